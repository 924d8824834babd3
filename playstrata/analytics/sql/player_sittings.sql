WITH {layers},
spans AS (
    SELECT *, max(end_second) OVER (PARTITION BY PlayerID ORDER BY start_second, end_second
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
    FROM activity WHERE PlayerID IS NOT NULL AND seconds >= 0
),
numbered AS (
    SELECT *, count(*) FILTER (start_second > latest_end + 1800)
                  OVER (PARTITION BY PlayerID ORDER BY start_second) AS sitting
    FROM spans
)
SELECT PlayerID, make_timestamp(min(start_second) * 1000000) AS sitting_start,
       make_timestamp(max(end_second) * 1000000) AS sitting_end,
       count(DISTINCT SessionID) AS sessions, count(DISTINCT GameID) AS games,
       sum(greatest(end_second - greatest(start_second, latest_end), 0))::BIGINT AS covered_seconds
FROM numbered
GROUP BY PlayerID, sitting
