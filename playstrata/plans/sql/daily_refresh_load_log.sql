WITH {landing},
runs(run, cut_off) AS (VALUES (1, TIMESTAMP '2024-05-04 20:00:00'), (2, TIMESTAMP 'infinity')),
games AS (SELECT * FROM runs JOIN landed_games ON landed_at < cut_off),
plays AS (SELECT * FROM runs JOIN landed_activity ON landed_at < cut_off),
catalogue AS (SELECT DISTINCT ON (run, GameID) * FROM games),
genres AS (SELECT DISTINCT run, Genre FROM plays JOIN catalogue USING (run, GameID)),
bands AS (
    SELECT DISTINCT run,
           CASE WHEN Level < 30 THEN 1 WHEN Level BETWEEN 31 AND 59 THEN 2
                WHEN Level > 60 THEN 3 END
    FROM plays
),
counts AS (
    SELECT run,
           (SELECT count(*) FROM games WHERE run = runs.run) AS "bronze.games_info",
           (SELECT count(*) FROM plays WHERE run = runs.run) AS "bronze.players_activity",
           (SELECT count(*) FROM catalogue WHERE run = runs.run) AS "silver.games_info",
           (SELECT count(*) FROM plays WHERE run = runs.run) AS "silver.players_activity",
           1::BIGINT AS "gold.session_metrics",
           (SELECT count(*) FROM genres WHERE run = runs.run) AS "gold.games_genre_metrics",
           (SELECT count(*) FROM bands WHERE run = runs.run) AS "gold.player_level_metrics"
    FROM runs
)
SELECT run, split_part(name, '.', 1) AS layer, split_part(name, '.', 2) AS table_name, row_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (run)) INTO NAME name VALUE row_count)
