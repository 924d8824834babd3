SELECT DISTINCT * EXCLUDE (landed_at) FROM players_activity
