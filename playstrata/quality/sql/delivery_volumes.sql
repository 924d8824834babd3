WITH counted AS (
    SELECT time_bucket(INTERVAL 2 HOUR, landed_at) AS slot_start, count(*) AS records
    FROM players_activity
    GROUP BY ALL
),
slots AS (
    SELECT unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 2 HOUR)) AS slot_start
    FROM counted
),
compared AS (
    SELECT slot_start, coalesce(counted.records, 0) AS records,
           avg(coalesce(counted.records, 0)) OVER week_before AS usual_records
    FROM slots LEFT JOIN counted USING (slot_start)
    WINDOW week_before AS (
        PARTITION BY hour(slot_start) ORDER BY slot_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER week_before = 7
)
SELECT *,
       CASE WHEN records * 2 < usual_records THEN 'low'
            WHEN records > usual_records * 2 THEN 'high'
            ELSE 'normal' END AS volume
FROM compared
WHERE records > 0 OR usual_records > 0
