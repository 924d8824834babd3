files AS (
    SELECT *,
           nullif(regexp_extract(path, '^(Games|Players)/[^/]+/[^/]*\.json$', 1), '') AS dataset,
           trim(body, E' \t\r\n') AS content,
           CASE content[1] WHEN '[' THEN ']' WHEN '{' THEN '}' END AS closer
    FROM landing_files
),
-- The first value is the shortest valid text that ends with the opening bracket's counterpart.
first_values AS (
    SELECT *,
           list_filter(
               list_transform(
                   range(1, len(lengths)), lambda n: content[:list_sum(lengths[:n])::BIGINT]
               ),
               lambda candidate: json_valid(candidate)
           )[1] AS first_text
    FROM (
        SELECT *, list_transform(string_split(content, closer), lambda p: length(p) + 1) AS lengths
        FROM files
    )
),
-- The records are null for a file that is blank or broken.
parsed_files AS (
    SELECT * EXCLUDE (elements),
           CASE WHEN len(list_filter(elements, lambda e: json_type(e) <> 'OBJECT')) = 0
                THEN elements END AS records
    FROM (
        SELECT *,
               json_extract(if(closer = '}', '[' || first_text || ']', first_text), '$[*]')
                   AS elements
        FROM first_values
    )
),
landed_records AS (
    SELECT path, landed_at, dataset, unnest(listed) AS record,
           generate_subscripts(listed, 1) AS record_number
    FROM (SELECT *, coalesce(records, [NULL]) AS listed FROM parsed_files)
    WHERE dataset IS NOT NULL AND content <> ''
),
landed_fields AS (
    SELECT landed_records.path, landed_at, dataset, record_number, member.key AS field,
           member.value ->> '$' AS text,
           CASE member.type
               WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'bigint' WHEN 'OBJECT' THEN 'struct'
               WHEN 'NULL' THEN NULL ELSE lower(member.type)
           END AS written
    FROM landed_records, json_each(record) AS member
),
landed_values AS (
    SELECT path AS source_path, landed_at, dataset, texts, wholes, numbers
    FROM landed_records
    LEFT JOIN (
        SELECT path, record_number,
               map_from_entries(list((field, text))) AS texts,
               map_from_entries(list((field, try_cast(text AS BIGINT)))
                                FILTER (written = 'bigint')) AS wholes,
               map_from_entries(list((field, try_cast(text AS DOUBLE)))
                                FILTER (written IN ('bigint', 'double'))) AS numbers
        FROM landed_fields
        GROUP BY path, record_number
    ) USING (path, record_number)
),
landed_games AS (
    SELECT texts['GameID'] AS GameID,
           texts['Genre'] AS Genre,
           texts['Publisher'] AS Publisher,
           texts['Rating'] AS Rating,
           wholes['Game_Length'] AS Game_Length,
           texts['ReleaseDate'] AS ReleaseDate,
           source_path,
           landed_at
    FROM landed_values
    WHERE dataset = 'Games'
),
landed_activity AS (
    SELECT texts['PlayerID'] AS PlayerID,
           texts['GameID'] AS GameID,
           texts['SessionID'] AS SessionID,
           texts['StartTime'] AS StartTime,
           texts['EndTime'] AS EndTime,
           texts['ActivityType'] AS ActivityType,
           wholes['Level'] AS Level,
           numbers['ExperiencePoints'] AS ExperiencePoints,
           wholes['AchievementsUnlocked'] AS AchievementsUnlocked,
           numbers['CurrencyEarned'] AS CurrencyEarned,
           numbers['CurrencySpent'] AS CurrencySpent,
           wholes['QuestsCompleted'] AS QuestsCompleted,
           wholes['EnemiesDefeated'] AS EnemiesDefeated,
           wholes['ItemsCollected'] AS ItemsCollected,
           wholes['Deaths'] AS Deaths,
           numbers['DistanceTraveled'] AS DistanceTraveled,
           wholes['ChatMessagesSent'] AS ChatMessagesSent,
           wholes['TeamEventsParticipated'] AS TeamEventsParticipated,
           wholes['SkillLevelUp'] AS SkillLevelUp,
           texts['PlayMode'] AS PlayMode,
           source_path,
           landed_at
    FROM landed_values
    WHERE dataset = 'Players'
)
