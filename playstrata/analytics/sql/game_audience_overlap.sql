WITH audiences AS (
    SELECT GameID, PlayerID, count(*) OVER (PARTITION BY GameID) AS players
    FROM (SELECT DISTINCT GameID, PlayerID FROM players_activity WHERE PlayerID IS NOT NULL)
)
SELECT a.GameID AS game_a, b.GameID AS game_b, count(*) AS shared_players,
       a.players AS players_a, b.players AS players_b,
       count(*) / (a.players + b.players - count(*)) AS jaccard
FROM audiences AS a JOIN audiences AS b ON a.PlayerID = b.PlayerID AND a.GameID < b.GameID
GROUP BY a.GameID, b.GameID, a.players, b.players
HAVING count(*) >= 2
