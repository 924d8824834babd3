WITH {layers},
changes AS (
    SELECT *, to_json([Genre, Publisher, Rating, Game_Length::VARCHAR, ReleaseDate]) AS content
    FROM game_deliveries
    QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY GameID ORDER BY landed_at NULLS FIRST)
)
SELECT GameID, Genre, Publisher, Rating, Game_Length, ReleaseDate,
       (row_number() OVER in_order)::INTEGER AS version, landed_at AS valid_from,
       lead(landed_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY GameID ORDER BY landed_at NULLS FIRST)
