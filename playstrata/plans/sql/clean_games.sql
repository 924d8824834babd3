WITH {layers}
SELECT * FROM silver_games
