WITH {layers},
active AS (
    SELECT DISTINCT PlayerID, date_trunc('week', play_date)::DATE AS monday
    FROM activity WHERE PlayerID IS NOT NULL AND play_date IS NOT NULL
),
cohorts AS (
    SELECT PlayerID, min(monday) AS cohort_week,
           count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM active GROUP BY PlayerID
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS week_offset, cohort_size,
       count(*) AS active_players, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (PlayerID)
GROUP BY cohort_week, week_offset, cohort_size
