WITH {layers},
sessions AS (
    SELECT PlayerID, SessionID, min(start_second) AS began, max(end_second) AS ended
    FROM activity WHERE seconds > 0 GROUP BY ALL
)
SELECT PlayerID, a.SessionID AS session_a, b.SessionID AS session_b,
       least(a.ended, b.ended) - greatest(a.began, b.began) AS overlap_seconds
FROM sessions AS a JOIN sessions AS b USING (PlayerID)
WHERE a.SessionID < b.SessionID AND overlap_seconds > 0
