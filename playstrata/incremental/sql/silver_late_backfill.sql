WITH {layers}
SELECT play_date,
       count(*) FILTER (landed_at < TIMESTAMP '2024-04-01 20:00:00') AS rows_before,
       count(*) FILTER (landed_at >= TIMESTAMP '2024-04-01 20:00:00') AS rows_added,
       count(*) AS rows_after, sum(minutes) AS total_minutes
FROM activity
GROUP BY play_date
