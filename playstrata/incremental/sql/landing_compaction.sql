-- A folder has one file as long as all records together are below the target size.
WITH {landing}
SELECT dataset, landed_at::DATE AS landing_date, count(DISTINCT path) AS source_files,
       count(*) AS records, count(DISTINCT record ->> 'GameID') AS game_ids,
       1::BIGINT AS output_files
FROM landed_records
WHERE record IS NOT NULL
GROUP BY dataset, landing_date
