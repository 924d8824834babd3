WITH per_session AS (
    SELECT SessionID,
           {
               changed: count(DISTINCT COLUMNS(* EXCLUDE (SessionID, landed_at))) > 1,
               filled: count(COLUMNS(* EXCLUDE (SessionID, landed_at))) BETWEEN 1 AND count(*) - 1
           } AS "\0"
    FROM players_activity
    WHERE SessionID IS NOT NULL
    GROUP BY SessionID
)
SELECT field, count(*) AS sessions, count(*) FILTER (found.changed) AS changed,
       count(*) FILTER (found.filled) AS filled
FROM per_session UNPIVOT (found FOR field IN (COLUMNS(* EXCLUDE (SessionID))))
WHERE found.changed OR found.filled
GROUP BY field
