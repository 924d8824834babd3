WITH {layers},
steps AS (
    SELECT PlayerID, GameID,
           lag(max(Level)) OVER (PARTITION BY PlayerID, GameID ORDER BY start_at) - max(Level) AS lost
    FROM activity
    WHERE PlayerID IS NOT NULL AND GameID IS NOT NULL AND start_at IS NOT NULL
      AND Level BETWEEN 1 AND 100
    GROUP BY PlayerID, GameID, start_at
)
SELECT GameID, count(*) AS returns, count(*) FILTER (lost > 0) AS drops,
       count(DISTINCT PlayerID) FILTER (lost > 0) AS players_affected,
       max(lost) FILTER (lost > 0) AS deepest_drop
FROM steps
WHERE lost IS NOT NULL
GROUP BY GameID
