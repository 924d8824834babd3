WITH versions AS (
    SELECT SessionID, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM players_activity)
    GROUP BY SessionID
)
SELECT SessionID, count(*) AS records, versions, count(*) - count(EndTime) AS open_records,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM players_activity JOIN versions USING (SessionID)
GROUP BY SessionID, versions
HAVING count(*) > 1
