WITH best AS (
    SELECT GameID, PlayerID, SessionID, max(ExperiencePoints) AS worth
    FROM players_activity
    WHERE GameID || PlayerID || SessionID IS NOT NULL AND ExperiencePoints IS NOT NULL
    GROUP BY ALL
)
SELECT GameID,
       (row_number() OVER (PARTITION BY GameID ORDER BY sum(worth) DESC, PlayerID))::INTEGER
           AS board_position,
       PlayerID, sum(worth) AS experience, count(*) AS sessions
FROM best
GROUP BY GameID, PlayerID
QUALIFY board_position <= 10
