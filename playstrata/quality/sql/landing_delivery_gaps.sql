WITH {landing},
filled AS (
    SELECT DISTINCT dataset, floor(epoch(landed_at) / 7200)::BIGINT AS slot
    FROM files WHERE dataset IS NOT NULL
),
missed AS (
    SELECT dataset, slot
    FROM (VALUES ('Games'), ('Players')) AS datasets(dataset),
         (SELECT unnest(generate_series(min(slot), max(slot))) AS slot FROM filled)
    EXCEPT SELECT dataset, slot FROM filled
)
SELECT dataset,
       make_timestamp(min(slot) * 7200 * 1000000) AS gap_start,
       make_timestamp((max(slot) + 1) * 7200 * 1000000) AS gap_end,
       count(*) AS missed_slots
FROM (SELECT *, slot - row_number() OVER (PARTITION BY dataset ORDER BY slot) AS gap FROM missed)
GROUP BY dataset, gap
