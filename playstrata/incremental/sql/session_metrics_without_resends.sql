WITH {layers},
current_records AS (
    SELECT * FROM activity
    WHERE SessionID IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY SessionID
        ORDER BY end_at IS NULL, landed_at DESC,
                 PlayerID DESC NULLS LAST, GameID DESC NULLS LAST, StartTime DESC NULLS LAST,
                 EndTime DESC NULLS LAST, ActivityType DESC NULLS LAST, Level DESC NULLS LAST,
                 ExperiencePoints DESC NULLS LAST, AchievementsUnlocked DESC NULLS LAST,
                 CurrencyEarned DESC NULLS LAST, CurrencySpent DESC NULLS LAST,
                 QuestsCompleted DESC NULLS LAST, EnemiesDefeated DESC NULLS LAST,
                 ItemsCollected DESC NULLS LAST, Deaths DESC NULLS LAST,
                 DistanceTraveled DESC NULLS LAST, ChatMessagesSent DESC NULLS LAST,
                 TeamEventsParticipated DESC NULLS LAST, SkillLevelUp DESC NULLS LAST,
                 PlayMode DESC NULLS LAST
    )
),
bases AS (
    SELECT 'records' AS basis, * FROM activity UNION ALL SELECT 'sessions', * FROM current_records
)
SELECT basis, count(landed_at) AS activities,
       round(avg(seconds) / 60) AS Avg_SessionDuration_minutes,
       round(avg(ExperiencePoints)) AS Avg_ExperiencePoints,
       round(avg(AchievementsUnlocked)) AS Avg_AchievementsUnlocked,
       round(avg(CurrencyEarned)) AS Avg_CurrencyEarned,
       round(avg(CurrencySpent)) AS Avg_CurrencySpent,
       round(avg(QuestsCompleted)) AS Avg_QuestsCompleted
FROM (SELECT unnest(['records', 'sessions']) AS basis) LEFT JOIN bases USING (basis)
GROUP BY basis
