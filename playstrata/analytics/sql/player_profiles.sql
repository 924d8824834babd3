WITH {layers}
SELECT PlayerID, count(*) AS activities, count(DISTINCT GameID) AS games,
       min(start_at) AS first_start, max(start_at) AS last_start, sum(minutes) AS total_minutes,
       sum(ExperiencePoints) AS experience, sum(CurrencySpent) AS currency_spent,
       max(Level) AS top_level,
       first(GameID ORDER BY in_game DESC, GameID) FILTER (GameID IS NOT NULL) AS favourite_game
FROM (SELECT *, count(*) OVER (PARTITION BY PlayerID, GameID) AS in_game FROM activity)
WHERE PlayerID IS NOT NULL
GROUP BY PlayerID
