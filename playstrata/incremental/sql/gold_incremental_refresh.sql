WITH {layers},
months AS (SELECT DISTINCT date_trunc('month', landed_at)::DATE AS landing_month FROM activity)
SELECT landing_month, Genre,
       round(avg(seconds) / 60) AS Avg_SessionDuration_minutes,
       sum(QuestsCompleted)::BIGINT AS Total_QuestsCompleted,
       round(avg(Game_Length)) AS Avg_Game_Length_minutes
FROM months JOIN matched ON date_trunc('month', landed_at) <= landing_month
GROUP BY landing_month, Genre
