WITH {layers}
SELECT play_date, count(*) AS records,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay >= 0 AND delay <= 24 * 3600) AS within_day,
       count(*) FILTER (delay > 24 * 3600 AND delay <= 168 * 3600) AS within_week,
       count(*) FILTER (delay > 168 * 3600) AS later,
       max(delay) AS max_lag_seconds, avg(delay) AS mean_lag_seconds
FROM (SELECT play_date, floor(epoch(landed_at))::BIGINT - start_second AS delay FROM activity)
WHERE play_date IS NOT NULL
GROUP BY play_date
