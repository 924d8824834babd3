time_texts AS (
    SELECT DISTINCT unnest([StartTime, EndTime]) AS raw FROM players_activity
),
instants AS (
    SELECT raw,
           make_timestamp(epoch_us(try_cast(
               CASE WHEN length(text) = 10 THEN text || 'T00:00:00Z'
                    WHEN regexp_matches(text, '(Z|[+-]\d\d:\d\d)$') THEN text
                    ELSE text || 'Z' END AS TIMESTAMPTZ
           ))) AS instant
    FROM (SELECT raw, trim(raw, ' ') AS text FROM time_texts)
    WHERE regexp_full_match(
        text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
    )
),
activity AS (
    SELECT players_activity.*,
           starts.instant AS start_at,
           ends.instant AS end_at,
           start_at::DATE AS play_date,
           floor(epoch(start_at))::BIGINT AS start_second,
           floor(epoch(end_at))::BIGINT AS end_second,
           end_second - start_second AS seconds,
           seconds / 60 AS minutes,
           CASE WHEN Level < 30 THEN 'Beginner' WHEN Level BETWEEN 31 AND 59 THEN 'Mid-Level'
                WHEN Level > 60 THEN 'Advanced' ELSE 'Unknown' END AS level_label
    FROM players_activity
    LEFT JOIN instants AS starts ON starts.raw = StartTime
    LEFT JOIN instants AS ends ON ends.raw = EndTime
),
silver_activity AS (
    SELECT PlayerID, GameID, SessionID, start_at AS StartTime, end_at AS EndTime, ActivityType,
           level_label AS Level, ExperiencePoints, AchievementsUnlocked, CurrencyEarned,
           CurrencySpent, QuestsCompleted, EnemiesDefeated, ItemsCollected, Deaths,
           DistanceTraveled, ChatMessagesSent, TeamEventsParticipated, SkillLevelUp, PlayMode,
           minutes AS SessionDuration, landed_at
    FROM activity
),
silver_games AS (
    SELECT DISTINCT GameID, Genre, Publisher,
           CASE Rating WHEN 'E' THEN 'Everyone' WHEN 'T' THEN 'Teen' WHEN 'M' THEN 'Mature'
                       ELSE 'NoRating' END AS Rating,
           Game_Length, ReleaseDate
    FROM games_info
),
matched AS (
    SELECT * FROM activity JOIN silver_games USING (GameID)
),
session_report AS (
    SELECT round(avg(seconds) / 60) AS Avg_SessionDuration_minutes,
           round(avg(ExperiencePoints)) AS Avg_ExperiencePoints,
           round(avg(AchievementsUnlocked)) AS Avg_AchievementsUnlocked,
           round(avg(CurrencyEarned)) AS Avg_CurrencyEarned,
           round(avg(CurrencySpent)) AS Avg_CurrencySpent,
           round(avg(QuestsCompleted)) AS Avg_QuestsCompleted
    FROM activity
),
genre_report AS (
    SELECT Genre,
           round(avg(seconds) / 60) AS Avg_SessionDuration_minutes,
           sum(QuestsCompleted)::BIGINT AS Total_QuestsCompleted,
           round(avg(Game_Length)) AS Avg_Game_Length_minutes
    FROM matched
    GROUP BY Genre
),
level_report AS (
    SELECT level_label AS Level,
           round(avg(EnemiesDefeated)) AS Avg_EnemiesDefeated,
           round(avg(QuestsCompleted)) AS Avg_QuestsCompleted
    FROM activity
    GROUP BY level_label
),
stacked_reports AS (
    SELECT table_name, Genre, Level, * EXCLUDE (table_name, Genre, Level)
    FROM (
        SELECT 'session_metrics' AS table_name, * FROM session_report
        UNION ALL BY NAME SELECT 'games_genre_metrics' AS table_name, * FROM genre_report
        UNION ALL BY NAME SELECT 'player_level_metrics' AS table_name, * FROM level_report
    )
),
-- Each game's record per delivery; the first catalogue has no landed_at.
game_deliveries AS (
    SELECT * FROM (SELECT * FROM games_info UNION ALL BY NAME SELECT * FROM games_updates)
    WHERE GameID IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY GameID, landed_at
        ORDER BY Genre DESC NULLS LAST, Publisher DESC NULLS LAST, Rating DESC NULLS LAST,
                 Game_Length DESC NULLS LAST, ReleaseDate DESC NULLS LAST
    )
)
