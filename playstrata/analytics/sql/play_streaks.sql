WITH {layers},
active AS (
    SELECT DISTINCT PlayerID, play_date,
           play_date - (dense_rank() OVER (PARTITION BY PlayerID ORDER BY play_date))::INT AS run
    FROM activity WHERE PlayerID IS NOT NULL AND play_date IS NOT NULL
),
runs AS (
    SELECT PlayerID, count(*) AS run_days, min(play_date) AS began,
           began - lag(max(play_date)) OVER (PARTITION BY PlayerID ORDER BY run) - 1 AS absence
    FROM active GROUP BY PlayerID, run
)
SELECT PlayerID, sum(run_days)::BIGINT AS active_days, count(*) AS streaks,
       max(run_days) AS longest_streak, first(began ORDER BY run_days DESC, began) AS longest_from,
       coalesce(max(absence), 0) AS longest_absence
FROM runs
GROUP BY PlayerID
