SELECT GameID, count(*) AS activities, count(DISTINCT PlayerID) AS players,
       sum(QuestsCompleted)::BIGINT AS quests,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM players_activity ANTI JOIN games_info USING (GameID)
GROUP BY GameID
