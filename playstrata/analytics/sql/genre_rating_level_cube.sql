WITH {layers}
SELECT grouping(Genre, Rating, level_label)::INTEGER AS rolled_up, Genre, Rating,
       level_label AS Level, count(*) AS activities, count(DISTINCT PlayerID) AS players,
       avg(minutes) AS avg_minutes, sum(QuestsCompleted)::BIGINT AS total_quests
FROM matched
GROUP BY CUBE (Genre, Rating, level_label)
HAVING count(*) > 0
