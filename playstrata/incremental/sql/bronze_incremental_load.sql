WITH {landing}
SELECT source_path, table_name, if(landed_at < TIMESTAMP '2024-05-04 20:00:00', 1, 2) AS run,
       count(*) AS row_count
FROM (
    SELECT source_path, 'games_info' AS table_name, landed_at FROM landed_games
    UNION ALL SELECT source_path, 'players_activity', landed_at FROM landed_activity
)
GROUP BY ALL
