SELECT PlayerID, spent, rank() OVER from_top AS spend_rank,
       cume_dist() OVER from_top AS player_share,
       sum(spent) OVER from_top / nullif(sum(spent) OVER (), 0) AS spend_share
FROM (
    SELECT PlayerID, sum(if(CurrencySpent > 0, CurrencySpent, 0)) AS spent
    FROM players_activity WHERE PlayerID IS NOT NULL GROUP BY PlayerID
)
WINDOW from_top AS (ORDER BY spent DESC)
