WITH {landing}
SELECT * EXCLUDE (landed_at) FROM landed_activity
