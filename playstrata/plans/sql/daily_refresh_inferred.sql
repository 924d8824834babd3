-- A quoted number counts here, and any one record of a game may stand.
WITH {landing},
games_info AS (
    SELECT DISTINCT ON (GameID) texts['GameID'] AS GameID, texts['Genre'] AS Genre,
           texts['Publisher'] AS Publisher, texts['Rating'] AS Rating,
           try_cast(texts['Game_Length'] AS DOUBLE) AS Game_Length,
           texts['ReleaseDate'] AS ReleaseDate
    FROM landed_values
    WHERE dataset = 'Games'
),
players_activity AS (
    (SELECT * FROM landed_activity LIMIT 0)
    UNION ALL BY NAME
    SELECT texts['GameID'] AS GameID, texts['StartTime'] AS StartTime, texts['EndTime'] AS EndTime,
           try_cast(texts['Level'] AS DOUBLE) AS Level,
           try_cast(texts['ExperiencePoints'] AS DOUBLE) AS ExperiencePoints,
           try_cast(texts['AchievementsUnlocked'] AS DOUBLE) AS AchievementsUnlocked,
           try_cast(texts['CurrencyEarned'] AS DOUBLE) AS CurrencyEarned,
           try_cast(texts['CurrencySpent'] AS DOUBLE) AS CurrencySpent,
           try_cast(texts['QuestsCompleted'] AS DOUBLE) AS QuestsCompleted,
           try_cast(texts['EnemiesDefeated'] AS DOUBLE) AS EnemiesDefeated
    FROM landed_values
    WHERE dataset = 'Players'
),
{layers}
SELECT * REPLACE (Total_QuestsCompleted::DOUBLE AS Total_QuestsCompleted) FROM stacked_reports
