WITH {layers},
runs AS (
    SELECT landed_at::DATE + if(hour(landed_at) < 20, 0, 1) AS run_date, count(*) AS new_rows
    FROM activity GROUP BY ALL
)
SELECT run_date, new_rows, count(*) AS total_rows,
       round(avg(seconds) / 60) AS Avg_SessionDuration_minutes,
       round(avg(ExperiencePoints)) AS Avg_ExperiencePoints,
       round(avg(AchievementsUnlocked)) AS Avg_AchievementsUnlocked,
       round(avg(CurrencyEarned)) AS Avg_CurrencyEarned,
       round(avg(CurrencySpent)) AS Avg_CurrencySpent,
       round(avg(QuestsCompleted)) AS Avg_QuestsCompleted
FROM runs JOIN activity ON landed_at < run_date + INTERVAL 20 HOUR
GROUP BY run_date, new_rows
