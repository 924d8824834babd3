WITH RECURSIVE {layers},
seats AS (
    SELECT DISTINCT PlayerID, GameID, start_second FROM activity
    WHERE PlayMode = 'Co-op' AND PlayerID || GameID IS NOT NULL AND start_second IS NOT NULL
),
links AS (
    SELECT DISTINCT a.PlayerID, b.PlayerID AS partner
    FROM seats AS a JOIN seats AS b USING (GameID, start_second)
),
reachable AS (
    SELECT PlayerID, partner FROM links
    UNION
    SELECT reachable.PlayerID, links.partner
    FROM reachable JOIN links ON links.PlayerID = reachable.partner
)
SELECT PlayerID, min(partner) AS group_id, count(*) AS group_size FROM reachable GROUP BY PlayerID
