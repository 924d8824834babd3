WITH {layers},
aged AS (
    SELECT *, if(regexp_full_match(ReleaseDate, '\d{4}-\d\d-\d\d'),
                 play_date - try_cast(ReleaseDate AS DATE), NULL) AS age_days
    FROM matched WHERE play_date IS NOT NULL
)
SELECT Genre, if(age_days < 0, -1, age_days // 365)::INTEGER AS age_years,
       count(DISTINCT GameID) AS games, count(*) AS activities,
       count(DISTINCT PlayerID) AS players, avg(minutes) AS avg_minutes
FROM aged
GROUP BY ALL
