WITH {layers}
SELECT * EXCLUDE (landed_at) FROM silver_activity
