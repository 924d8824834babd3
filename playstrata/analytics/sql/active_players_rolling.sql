WITH {layers},
active AS (
    SELECT DISTINCT PlayerID, play_date AS active_on,
           min(play_date) OVER (PARTITION BY PlayerID) AS first_date
    FROM activity WHERE PlayerID IS NOT NULL AND play_date IS NOT NULL
)
SELECT play_date,
       count(DISTINCT PlayerID) FILTER (active_on = play_date) AS players_1d,
       count(DISTINCT PlayerID) FILTER (active_on > play_date - 7) AS players_7d,
       count(DISTINCT PlayerID) AS players_30d,
       count(DISTINCT PlayerID) FILTER (first_date = play_date) AS new_players,
       players_1d / players_30d AS stickiness
FROM (SELECT DISTINCT active_on AS play_date FROM active)
JOIN active ON active_on BETWEEN play_date - 29 AND play_date
GROUP BY play_date
