WITH split AS (
    SELECT *,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') AS is_well_quoted,
           [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS cells
    FROM activity_csv_lines
), headers AS (
    SELECT file_id, cells AS names
    FROM split
    WHERE line_no = 1 AND is_well_quoted AND list_bool_and([
        len([cell FOR cell IN cells IF cell = name]) = 1
        FOR name IN ['id', 'log_name', 'subject_id', 'subject_type', 'properties', 'created_at',
                'updated_at', 'subscriber_id']
    ])
), members AS (
    SELECT *,
           try_cast(regexp_extract(as_text, '^[-+]?\d+$') AS BIGINT) AS as_integer,
           try_cast(regexp_extract(as_text, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$')
               AS TIMESTAMP) AS as_time
    FROM (
        SELECT file_id, line_no, names IS NOT NULL AS has_header,
               is_well_quoted AND len(cells) = len(names) AS has_shape,
               unnest(names) AS name, unnest(cells) AS as_text
        FROM split LEFT JOIN headers USING (file_id)
        WHERE line_no <> 1 AND line <> ''
    )
)
SELECT file_id,
       line_no,
       CASE WHEN NOT has_header THEN 'bad_header'
            WHEN NOT has_shape THEN 'bad_shape'
            WHEN bool_or(as_text IS NULL AND name IN ('id', 'subscriber_id')) THEN 'bad_value'
            WHEN bool_or(as_text IS NOT NULL AND (
                     name IN ('id', 'subject_id', 'subscriber_id') AND as_integer IS NULL
                     OR name IN ('created_at', 'updated_at') AND as_time IS NULL
                 )) THEN 'bad_value'
            ELSE 'accepted'
       END AS outcome,
       max(as_integer) FILTER (name = 'id') AS id,
       max(as_text) FILTER (name = 'log_name') AS log_name,
       max(as_integer) FILTER (name = 'subject_id') AS subject_id,
       max(as_text) FILTER (name = 'subject_type') AS subject_type,
       max(as_text) FILTER (name = 'properties') AS properties,
       max(as_time) FILTER (name = 'created_at') AS created_at,
       max(as_time) FILTER (name = 'updated_at') AS updated_at,
       max(as_integer) FILTER (name = 'subscriber_id') AS subscriber_id
FROM members
GROUP BY file_id, line_no, has_header, has_shape
