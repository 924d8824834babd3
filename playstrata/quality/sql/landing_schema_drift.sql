WITH {landing},
declared AS (
    SELECT dataset, column_name AS field, replace(lower(column_type), 'varchar', 'string') AS wanted
    FROM (
        SELECT 'Games' AS dataset, * FROM (DESCRIBE games_info)
        UNION ALL SELECT 'Players', * FROM (DESCRIBE players_activity)
    )
    WHERE column_name <> 'landed_at'
),
issues AS (
    SELECT dataset, landed_at, path, field, if(wanted IS NULL, 'undeclared', 'mistyped') AS issue
    FROM landed_fields LEFT JOIN declared USING (dataset, field)
    WHERE wanted IS NULL OR NOT (written = wanted OR (written = 'bigint' AND wanted = 'double'))
    UNION ALL
    SELECT dataset, landed_at, path, field, 'missing'
    FROM landed_records JOIN declared USING (dataset)
    WHERE NOT list_contains(json_keys(record), field)
)
SELECT dataset, landed_at::DATE AS landing_date, field, issue,
       count(*) AS records, count(DISTINCT path) AS files
FROM issues
GROUP BY ALL
