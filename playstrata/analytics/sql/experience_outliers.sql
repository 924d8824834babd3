WITH quartiles AS (
    SELECT GameID, quantile_cont(ExperiencePoints, 0.25) AS q1,
           quantile_cont(ExperiencePoints, 0.75) AS q3
    FROM players_activity GROUP BY GameID HAVING count(ExperiencePoints) >= 30
)
SELECT SessionID, PlayerID, GameID, ExperiencePoints, q3 + 3 * (q3 - q1) AS upper_fence
FROM players_activity JOIN quartiles USING (GameID)
WHERE ExperiencePoints > upper_fence
