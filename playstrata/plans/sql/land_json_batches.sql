SELECT * EXCLUDE (landed_at), date_trunc('hour', landed_at) AS batch_hour FROM players_activity
