WITH {landing}
SELECT path, dataset,
       CASE WHEN dataset IS NULL THEN 'ignored'
            WHEN content = '' THEN 'blank'
            WHEN records IS NULL THEN 'broken'
            WHEN first_text <> content THEN 'trailing'
            WHEN len(records) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       if(dataset IS NULL, 0, coalesce(len(records), 0)) AS records,
       strlen(body) AS size_bytes
FROM parsed_files
