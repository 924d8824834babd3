WITH {layers}
SELECT * EXCLUDE (landed_at) FROM silver_activity JOIN silver_games USING (GameID)
