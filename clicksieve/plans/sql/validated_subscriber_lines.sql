WITH split AS (
    SELECT *,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') AS is_well_quoted,
           [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS cells
    FROM subscriber_csv_lines
), headers AS (
    SELECT file_id, cells AS names
    FROM split
    WHERE line_no = 1 AND is_well_quoted AND list_bool_and([
        len([cell FOR cell IN cells IF cell = name]) = 1
        FOR name IN ['id', 'email', 'status', 'source', 'sent', 'opens_count', 'clicks_count',
                'open_rate', 'click_rate', 'ip_address', 'subscribed_at',
                'unsubscribed_at', 'created_at', 'updated_at', 'fields', 'groups',
                'opted_in_at', 'optin_ip']
    ])
), members AS (
    SELECT *,
           try_cast(regexp_extract(as_text, '^[-+]?\d+$') AS BIGINT) AS as_integer,
           try_cast(regexp_extract(as_text, '^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$') AS DOUBLE)
               AS as_rate,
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
            WHEN bool_or(as_text IS NULL AND name IN ('id')) THEN 'bad_value'
            WHEN bool_or(as_text IS NOT NULL AND (
                     name IN ('id', 'sent', 'opens_count', 'clicks_count') AND as_integer IS NULL
                     OR name IN ('subscribed_at', 'unsubscribed_at', 'created_at', 'updated_at', 'opted_in_at') AND as_time IS NULL
                     OR name IN ('open_rate', 'click_rate') AND as_rate IS NULL
                 )) THEN 'bad_value'
            ELSE 'accepted'
       END AS outcome,
       max(as_integer) FILTER (name = 'id') AS id,
       max(as_text) FILTER (name = 'email') AS email,
       max(as_text) FILTER (name = 'status') AS status,
       max(as_text) FILTER (name = 'source') AS source,
       max(as_integer) FILTER (name = 'sent') AS sent,
       max(as_integer) FILTER (name = 'opens_count') AS opens_count,
       max(as_integer) FILTER (name = 'clicks_count') AS clicks_count,
       max(as_rate) FILTER (name = 'open_rate') AS open_rate,
       max(as_rate) FILTER (name = 'click_rate') AS click_rate,
       max(as_text) FILTER (name = 'ip_address') AS ip_address,
       max(as_time) FILTER (name = 'subscribed_at') AS subscribed_at,
       max(as_time) FILTER (name = 'unsubscribed_at') AS unsubscribed_at,
       max(as_time) FILTER (name = 'created_at') AS created_at,
       max(as_time) FILTER (name = 'updated_at') AS updated_at,
       max(as_text) FILTER (name = 'fields') AS fields,
       max(as_text) FILTER (name = 'groups') AS groups,
       max(as_time) FILTER (name = 'opted_in_at') AS opted_in_at,
       max(as_text) FILTER (name = 'optin_ip') AS optin_ip
FROM members
GROUP BY file_id, line_no, has_header, has_shape
