WITH {layers}
SELECT level_label AS standard_label,
       CASE WHEN Level BETWEEN 1 AND 29 THEN 'Beginner'
            WHEN Level BETWEEN 30 AND 59 THEN 'Mid-Level'
            WHEN Level BETWEEN 60 AND 100 THEN 'Advanced' ELSE 'Unknown' END AS custom_label,
       count(*) AS activities,
       round(avg(EnemiesDefeated)) AS Avg_EnemiesDefeated,
       round(avg(QuestsCompleted)) AS Avg_QuestsCompleted
FROM activity
GROUP BY ALL
