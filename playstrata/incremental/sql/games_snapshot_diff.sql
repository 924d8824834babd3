WITH {layers},
cells AS (
    SELECT GameID, coalesce(landed_at, TIMESTAMP '-infinity') AS known_at,
           unnest(['Genre', 'Publisher', 'Rating', 'Game_Length', 'ReleaseDate']) AS field,
           unnest([Genre, Publisher, Rating, Game_Length::VARCHAR, ReleaseDate]) AS text
    FROM game_deliveries
),
earlier AS (
    SELECT * FROM cells WHERE known_at < TIMESTAMP '2024-03-01'
    QUALIFY known_at = max(known_at) OVER (PARTITION BY GameID)
),
latest AS (SELECT * FROM cells QUALIFY known_at = max(known_at) OVER (PARTITION BY GameID))
SELECT GameID, field, if(earlier.known_at IS NULL, 'added', 'changed') AS change_type,
       earlier.text AS old_value, latest.text AS new_value
FROM latest LEFT JOIN earlier USING (GameID, field)
WHERE change_type = 'added' OR old_value IS DISTINCT FROM new_value
