WITH kept AS (
    FROM players_activity
    QUALIFY PlayerID IS NULL OR max(landed_at) OVER (PARTITION BY PlayerID) >= DATE '2024-02-01'
)
FROM (
    WITH players_activity AS (FROM kept),
    {layers}
    SELECT * EXCLUDE (landed_at) FROM silver_activity
)
