WITH {layers},
checked AS (
    SELECT *,
           [PlayerID, GameID, SessionID, StartTime, ActivityType, PlayMode] AS texts,
           [Level, ExperiencePoints, AchievementsUnlocked, CurrencyEarned, CurrencySpent,
            QuestsCompleted, EnemiesDefeated, ItemsCollected, Deaths, DistanceTraveled,
            ChatMessagesSent, TeamEventsParticipated, SkillLevelUp] AS numbers,
           concat_ws(',',
               if(list_count(texts) + list_count(numbers) < 19, 'missing_field', NULL),
               if((StartTime IS NOT NULL AND start_at IS NULL)
                  OR (EndTime IS NOT NULL AND end_at IS NULL), 'bad_time', NULL),
               if(seconds < 0, 'ends_before_start', NULL),
               if(ActivityType NOT IN ('Playing', 'AFK', 'In-Queue')
                  OR PlayMode NOT IN ('Solo', 'Co-op', 'PvP'), 'unknown_category', NULL),
               if(Level NOT BETWEEN 1 AND 100 OR list_min(numbers) < 0, 'out_of_range', NULL)
           ) AS reasons
    FROM activity
)
SELECT PlayerID, GameID, SessionID, StartTime, EndTime, ActivityType, Level, ExperiencePoints,
       AchievementsUnlocked, CurrencyEarned, CurrencySpent, QuestsCompleted, EnemiesDefeated,
       ItemsCollected, Deaths, DistanceTraveled, ChatMessagesSent, TeamEventsParticipated,
       SkillLevelUp, PlayMode, landed_at, reasons
FROM checked
WHERE reasons <> ''
