WITH {layers},
latest AS (
    SELECT * FROM game_deliveries
    QUALIFY row_number() OVER (PARTITION BY GameID ORDER BY landed_at DESC NULLS LAST) = 1
)
SELECT GameID, Genre, Publisher,
       CASE Rating WHEN 'E' THEN 'Everyone' WHEN 'T' THEN 'Teen' WHEN 'M' THEN 'Mature'
                   ELSE 'NoRating' END AS Rating,
       Game_Length, ReleaseDate, landed_at AS updated_at
FROM latest
UNION ALL SELECT *, NULL FROM silver_games WHERE GameID IS NULL
