WITH {layers},
daily AS (
    SELECT GameID, play_date, sum(coalesce(CurrencyEarned, 0)) AS earned,
           sum(coalesce(CurrencySpent, 0)) AS spent, earned - spent AS net
    FROM activity WHERE GameID IS NOT NULL AND play_date IS NOT NULL GROUP BY GameID, play_date
)
SELECT *,
       sum(net) OVER (PARTITION BY GameID ORDER BY play_date
                      RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS net_7d,
       sum(net) OVER (PARTITION BY GameID ORDER BY play_date) AS balance
FROM daily
