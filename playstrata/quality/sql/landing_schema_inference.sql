WITH {landing},
seen AS (
    SELECT dataset, field, written FROM landed_fields
    UNION SELECT dataset, '_corrupt_record', 'string' FROM landed_records WHERE record IS NULL
)
SELECT dataset, field,
       CASE WHEN count(written) = 1 THEN max(written)
            WHEN string_agg(written, ',' ORDER BY written) = 'bigint,double' THEN 'double'
            ELSE 'string' END AS data_type
FROM seen
GROUP BY dataset, field
