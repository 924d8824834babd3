WITH {landing}
SELECT path, dataset, landed_at, len(records) AS records,
       first_value(path) OVER (PARTITION BY dataset, body ORDER BY landed_at, path) AS original_path
FROM parsed_files
WHERE dataset IS NOT NULL AND len(parsed_files.records) > 0
QUALIFY path <> original_path
