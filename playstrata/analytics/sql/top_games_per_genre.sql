WITH {layers},
weekly AS (
    SELECT date_trunc('week', start_at)::DATE AS week_start, Genre, GameID,
           sum(seconds)::BIGINT AS play_seconds, count(DISTINCT PlayerID) AS players
    FROM matched WHERE seconds > 0 GROUP BY ALL
)
SELECT week_start, Genre,
       (row_number() OVER (PARTITION BY week_start, Genre ORDER BY play_seconds DESC, GameID))::INT
           AS chart_position,
       GameID, play_seconds, players
FROM weekly
QUALIFY chart_position <= 10
