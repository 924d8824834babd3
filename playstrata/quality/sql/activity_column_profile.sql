WITH cells AS (
    SELECT column_name, text
    FROM (SELECT COLUMNS(* EXCLUDE (landed_at))::VARCHAR FROM players_activity)
    UNPIVOT (text FOR column_name IN (COLUMNS(*)))
),
typed AS (
    SELECT column_name,
           if(column_type = 'DOUBLE' AND text = '-0.0', '0.0', text) AS text,
           if(column_type = 'VARCHAR', NULL, try_cast(text AS DOUBLE)) AS number,
           if(column_type = 'VARCHAR', length(text), NULL) AS text_length,
           (SELECT count(*) FROM players_activity) AS row_count
    FROM (DESCRIBE players_activity) LEFT JOIN cells USING (column_name)
    WHERE column_name <> 'landed_at'
)
SELECT column_name, row_count, row_count - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count, min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean_value, max(text_length) AS max_length
FROM typed
GROUP BY column_name, row_count
