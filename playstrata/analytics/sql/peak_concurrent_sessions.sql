WITH {layers},
played AS (
    SELECT DISTINCT GameID, SessionID, start_second, end_second
    FROM activity WHERE GameID IS NOT NULL AND seconds > 0
),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY GameID ORDER BY moment)::BIGINT AS running
    FROM (SELECT GameID, unnest([start_second, end_second]) AS moment, unnest([1, -1]) AS step
          FROM played)
)
SELECT GameID, count(*) // 2 AS sessions, max(running) AS peak_sessions,
       make_timestamp(first(moment ORDER BY running DESC, moment) * 1000000) AS peak_at
FROM levels
GROUP BY GameID
