WITH {landing}
SELECT * EXCLUDE (source_path, landed_at) FROM landed_activity
