WITH {layers},
periods AS (
    SELECT GameID, Genre, Game_Length, coalesce(landed_at, TIMESTAMP '-infinity') AS valid_from,
           lead(landed_at, 1, TIMESTAMP 'infinity')
               OVER (PARTITION BY GameID ORDER BY landed_at NULLS FIRST) AS valid_to
    FROM game_deliveries
)
SELECT Genre,
       round(avg(seconds) / 60) AS Avg_SessionDuration_minutes,
       sum(QuestsCompleted)::BIGINT AS Total_QuestsCompleted,
       round(avg(Game_Length)) AS Avg_Game_Length_minutes
FROM activity JOIN periods USING (GameID)
WHERE start_at >= valid_from AND start_at < valid_to
GROUP BY Genre
