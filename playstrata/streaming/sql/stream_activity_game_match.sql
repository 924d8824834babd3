WITH {landing},
earliest AS (
    SELECT GameID AS game, Genre, landed_at AS game_landed_at FROM landed_games
    QUALIFY row_number() OVER (PARTITION BY GameID ORDER BY landed_at, Genre NULLS FIRST) = 1
)
SELECT SessionID, GameID, landed_at, game IS NOT NULL AS is_matched, Genre, game_landed_at
FROM landed_activity
LEFT JOIN earliest ON game = GameID AND game_landed_at <= landed_at + INTERVAL 24 HOUR
