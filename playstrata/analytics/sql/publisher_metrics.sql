WITH {layers}
SELECT Publisher, count(DISTINCT silver_games.GameID) AS games,
       count(DISTINCT activity.GameID) AS games_played, count(activity.GameID) AS activities,
       count(DISTINCT PlayerID) AS players, sum(minutes) AS total_minutes,
       avg(minutes) AS avg_minutes, sum(CurrencySpent) AS currency_spent
FROM silver_games LEFT JOIN activity ON activity.GameID = silver_games.GameID
WHERE silver_games.GameID IS NOT NULL
GROUP BY Publisher
