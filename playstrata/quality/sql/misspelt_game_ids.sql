WITH orphans AS (
    SELECT GameID, count(*) AS activities
    FROM players_activity ANTI JOIN games_info USING (GameID)
    GROUP BY GameID
)
SELECT orphans.GameID, activities, min(games.GameID) AS catalogued_id,
       count(DISTINCT games.GameID) AS candidates
FROM orphans
JOIN games_info AS games ON lower(trim(games.GameID, ' ')) = lower(trim(orphans.GameID, ' '))
GROUP BY ALL
