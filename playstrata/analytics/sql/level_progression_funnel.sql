WITH {layers},
pairs AS (
    SELECT Genre, min(start_second) FILTER (Level < 30) AS began,
           list(start_second) FILTER (Level BETWEEN 31 AND 59) AS mid_starts,
           list(start_second) FILTER (Level > 60) AS advanced_starts
    FROM matched WHERE PlayerID IS NOT NULL GROUP BY PlayerID, GameID, Genre
),
to_mid AS (SELECT *, list_min(list_filter(mid_starts, lambda s: s > began)) AS mid FROM pairs),
to_advanced AS (
    SELECT *, list_min(list_filter(advanced_starts, lambda s: s > mid)) AS advanced FROM to_mid
)
SELECT Genre, count(*) AS beginners, count(mid) AS reached_mid, count(advanced) AS reached_advanced,
       avg(mid - began) / 3600 AS avg_hours_to_mid,
       avg(advanced - began) / 3600 AS avg_hours_to_advanced
FROM to_advanced
WHERE began IS NOT NULL
GROUP BY Genre
