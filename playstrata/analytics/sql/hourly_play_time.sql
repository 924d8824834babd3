WITH {layers},
covered AS (
    SELECT Genre, start_second, end_second,
           unnest(range(floor(start_second / 3600)::BIGINT * 3600, end_second, 3600)) AS hour_second
    FROM matched WHERE seconds > 0
)
SELECT make_timestamp(hour_second * 1000000) AS hour_start, Genre, count(*) AS activities,
       sum(least(end_second, hour_second + 3600) - greatest(start_second, hour_second))::BIGINT
           AS play_seconds
FROM covered
GROUP BY ALL
