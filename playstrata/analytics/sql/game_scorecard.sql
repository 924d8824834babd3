WITH {layers}
SELECT silver_games.GameID, Genre, count(activity.GameID) AS activities,
       sum(if(seconds > 0 AND ActivityType = 'Playing', seconds, 0))::BIGINT AS playing_seconds,
       sum(if(seconds > 0 AND ActivityType = 'AFK', seconds, 0))::BIGINT AS afk_seconds,
       sum(if(seconds > 0 AND ActivityType = 'In-Queue', seconds, 0))::BIGINT AS queue_seconds,
       sum(if(seconds > 0 AND (ActivityType IN ('Playing', 'AFK', 'In-Queue')) IS NOT TRUE,
              seconds, 0))::BIGINT AS other_seconds,
       playing_seconds / nullif(playing_seconds + afk_seconds + queue_seconds + other_seconds, 0)
           AS playing_share,
       sum(EnemiesDefeated) FILTER (EnemiesDefeated >= 0 AND Deaths >= 0)
           / nullif(sum(Deaths) FILTER (EnemiesDefeated >= 0 AND Deaths >= 0), 0)
           AS enemies_per_death
FROM silver_games LEFT JOIN activity ON activity.GameID = silver_games.GameID
WHERE silver_games.GameID IS NOT NULL
GROUP BY silver_games.GameID, Genre
