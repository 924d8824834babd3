SELECT GameID, field, if(raw_value IS NULL, 'missing', 'invalid') AS problem, raw_value
FROM (
    SELECT GameID,
           unnest(['GameID', 'Genre', 'Publisher', 'Rating', 'Game_Length', 'ReleaseDate'])
               AS field,
           unnest([GameID, Genre, Publisher, Rating, Game_Length::VARCHAR, ReleaseDate])
               AS raw_value,
           unnest([
               GameID <> '',
               Genre IN ('MMO', 'FPS', 'RPG', 'Adventure', 'Strategy'),
               Publisher <> '',
               Rating IN ('E', 'T', 'M'),
               Game_Length BETWEEN 0 AND 99,
               regexp_full_match(ReleaseDate, '\d{4}-\d\d-\d\d')
                   AND try_cast(ReleaseDate AS DATE) IS NOT NULL
           ]) AS is_valid
    FROM (SELECT DISTINCT * FROM games_info)
)
WHERE is_valid IS NOT TRUE
