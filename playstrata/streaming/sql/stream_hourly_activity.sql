WITH {layers}
SELECT date_trunc('hour', start_at) AS hour_start, PlayMode, count(*) AS activities,
       sum(ExperiencePoints) AS experience, sum(CurrencySpent) AS currency_spent
FROM activity
WHERE landed_at <= start_at + INTERVAL 24 HOUR
GROUP BY ALL
