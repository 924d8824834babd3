WITH ranges(field, low, high) AS (
    VALUES ('Level', 1, 100), ('ExperiencePoints', 100, 10000), ('AchievementsUnlocked', 0, 10),
           ('CurrencyEarned', 100, 5000), ('CurrencySpent', 0, 3000), ('QuestsCompleted', 0, 20),
           ('EnemiesDefeated', 0, 50), ('ItemsCollected', 0, 100), ('Deaths', 0, 10),
           ('DistanceTraveled', 1, 10000), ('ChatMessagesSent', 0, 100),
           ('TeamEventsParticipated', 0, 5), ('SkillLevelUp', 0, 10),
           ('ActivityType', NULL, NULL), ('PlayMode', NULL, NULL)
),
cells AS (
    SELECT landing_week, field, text, try_cast(text AS DOUBLE) AS number
    FROM (
        SELECT date_trunc('week', landed_at)::DATE AS landing_week,
               COLUMNS(* EXCLUDE (landed_at))::VARCHAR
        FROM players_activity
    ) UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (landing_week))))
),
shares AS (
    SELECT landing_week, field,
           CASE WHEN text IS NULL THEN 'null'
                WHEN field = 'ActivityType' AND text IN ('Playing', 'AFK', 'In-Queue') THEN text
                WHEN field = 'PlayMode' AND text IN ('Solo', 'Co-op', 'PvP') THEN text
                WHEN low IS NULL THEN 'other'
                WHEN number < low THEN 'below'
                WHEN number > high THEN 'above'
                ELSE floor((number - low) * 10 / (high - low + 1))::INT::VARCHAR END AS bin,
           (sum(count(*)) OVER (PARTITION BY landing_week, field))::BIGINT AS records,
           count(*) / records AS share
    FROM cells JOIN ranges USING (field)
    GROUP BY landing_week, field, bin
)
SELECT later.landing_week, later.field, later.records, earlier.records AS previous_records,
       1 - sum(if(later.bin = earlier.bin, least(later.share, earlier.share), 0)) AS shift
FROM shares AS later
JOIN shares AS earlier ON later.field = earlier.field AND later.landing_week = earlier.landing_week + 7
GROUP BY ALL
