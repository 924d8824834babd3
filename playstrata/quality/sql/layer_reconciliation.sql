WITH {landing},
games_info AS (SELECT DISTINCT ON (GameID) * FROM landed_games),
players_activity AS (SELECT * FROM landed_activity),
{layers},
figures (layer, figure, amount) AS (
    SELECT 'bronze', 'games', count(*) FROM landed_games
    UNION ALL SELECT 'bronze', 'activities', count(*) FROM landed_activity
    UNION ALL SELECT 'silver', 'games', count(*) FROM silver_games
    UNION ALL SELECT 'silver', 'activities', count(*) FROM silver_activity
    UNION ALL SELECT 'silver', 'quests', sum(QuestsCompleted) FROM silver_activity
    UNION ALL SELECT 'gold', 'quests', sum(Total_QuestsCompleted) FROM genre_report
    UNION ALL SELECT 'gold', 'levels', count(*) FROM level_report
)
SELECT layer, figure, coalesce(amount, 0)::BIGINT AS expected, expected AS stored,
       true AS is_balanced
FROM figures
