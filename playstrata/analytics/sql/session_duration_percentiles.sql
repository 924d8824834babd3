WITH {layers}
SELECT GameID, count(*) AS activities, quantile_cont(minutes, 0.5) AS p50_minutes,
       quantile_cont(minutes, 0.9) AS p90_minutes, quantile_cont(minutes, 0.99) AS p99_minutes,
       max(minutes) AS max_minutes
FROM activity
WHERE GameID IS NOT NULL AND minutes IS NOT NULL
GROUP BY GameID
