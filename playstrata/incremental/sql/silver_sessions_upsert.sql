WITH {layers}
SELECT PlayerID, GameID, SessionID, start_at AS StartTime, end_at AS EndTime, ActivityType,
       level_label AS Level, ExperiencePoints, AchievementsUnlocked, CurrencyEarned, CurrencySpent,
       QuestsCompleted, EnemiesDefeated, ItemsCollected, Deaths, DistanceTraveled,
       ChatMessagesSent, TeamEventsParticipated, SkillLevelUp, PlayMode,
       minutes AS SessionDuration, landed_at
FROM (
    SELECT * FROM activity
    WHERE SessionID IS NOT NULL
    -- DuckDB sorts nulls last in either direction.
    QUALIFY 1 = row_number() OVER (
        PARTITION BY SessionID
        ORDER BY end_at IS NULL, landed_at DESC, PlayerID DESC, GameID DESC, StartTime DESC,
                 EndTime DESC, ActivityType DESC, Level DESC, ExperiencePoints DESC,
                 AchievementsUnlocked DESC, CurrencyEarned DESC, CurrencySpent DESC,
                 QuestsCompleted DESC, EnemiesDefeated DESC, ItemsCollected DESC, Deaths DESC,
                 DistanceTraveled DESC, ChatMessagesSent DESC, TeamEventsParticipated DESC,
                 SkillLevelUp DESC, PlayMode DESC
    )
)
