WITH {layers}
SELECT SessionID, min(PlayerID) AS PlayerID, min(GameID) AS GameID, min(start_at) AS started_at,
       max(landed_at) AS last_landed, count(*) AS records
FROM activity
WHERE SessionID IS NOT NULL
GROUP BY SessionID
HAVING count(end_at) = 0
