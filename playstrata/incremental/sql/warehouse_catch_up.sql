-- A full run over the files that each of the three runs has seen.
WITH all_files AS (FROM landing_files)
(
    WITH landing_files AS (FROM all_files WHERE landed_at < TIMESTAMP '2024-05-04 20:00:00'),
    {landing},
    games_info AS (SELECT DISTINCT ON (GameID) * FROM landed_games),
    players_activity AS (FROM landed_activity),
    {layers}
    SELECT 1 AS run, * FROM stacked_reports
)
UNION ALL
(
    WITH landing_files AS (FROM all_files WHERE landed_at < TIMESTAMP '2024-05-06 20:00:00'),
    {landing},
    games_info AS (SELECT DISTINCT ON (GameID) * FROM landed_games),
    players_activity AS (FROM landed_activity),
    {layers}
    SELECT 2 AS run, * FROM stacked_reports
)
UNION ALL
(
    WITH landing_files AS (FROM all_files),
    {landing},
    games_info AS (SELECT DISTINCT ON (GameID) * FROM landed_games),
    players_activity AS (FROM landed_activity),
    {layers}
    SELECT 3 AS run, * FROM stacked_reports
)
