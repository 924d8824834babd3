WITH {layers},
-- DuckDB takes the later of two instants with the same clock time, so the earlier one is tried too.
local_instants AS (
    SELECT raw,
           timezone('Europe/Paris', instant) AS later,
           make_timestamp(epoch_us(CASE
               WHEN regexp_matches(raw, '(Z|[+-]\d\d:\d\d) *$') THEN timezone('UTC', instant)
               WHEN timezone('Europe/Paris', later - INTERVAL 1 HOUR) = instant
                   THEN later - INTERVAL 1 HOUR
               ELSE later
           END)) AS utc
    FROM instants
)
SELECT SessionID, starts.utc AS start_utc, ends.utc AS end_utc,
       (floor(epoch(end_utc)) - floor(epoch(start_utc))) / 60 AS SessionDuration
FROM players_activity
LEFT JOIN local_instants AS starts ON starts.raw = StartTime
LEFT JOIN local_instants AS ends ON ends.raw = EndTime
