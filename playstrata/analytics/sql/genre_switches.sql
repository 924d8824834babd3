WITH {layers},
moves AS (
    SELECT PlayerID, lag(Genre) OVER in_order AS from_genre, Genre AS to_genre
    FROM matched
    WHERE PlayerID IS NOT NULL AND start_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY PlayerID ORDER BY start_at, GameID)
    QUALIFY lag(GameID) OVER in_order <> GameID
)
SELECT from_genre, to_genre, count(*) AS switches, count(DISTINCT PlayerID) AS players,
       count(*) / sum(count(*)) OVER (PARTITION BY from_genre) AS switch_share
FROM moves
GROUP BY from_genre, to_genre
