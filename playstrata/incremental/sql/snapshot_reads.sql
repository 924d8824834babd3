-- Silver activity as the second and the third run stored it.
WITH all_files AS (FROM landing_files)
(
    WITH landing_files AS (FROM all_files WHERE landed_at < TIMESTAMP '2024-05-06 20:00:00'),
    {landing},
    games_info AS (SELECT DISTINCT ON (GameID) * FROM landed_games),
    players_activity AS (FROM landed_activity),
    {layers}
    SELECT 2 AS opened_after_run, * EXCLUDE (landed_at) FROM silver_activity
)
UNION ALL
(
    WITH landing_files AS (FROM all_files),
    {landing},
    games_info AS (SELECT DISTINCT ON (GameID) * FROM landed_games),
    players_activity AS (FROM landed_activity),
    {layers}
    SELECT 3 AS opened_after_run, * EXCLUDE (landed_at) FROM silver_activity
)
