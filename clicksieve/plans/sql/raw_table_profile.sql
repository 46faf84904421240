WITH subscriber_counts AS (
    SELECT count(*) AS row_count, count(COLUMNS(*))
    FROM (
        SELECT * REPLACE (nullif(open_rate, 'nan') AS open_rate, nullif(click_rate, 'nan') AS click_rate)
        FROM subscribers_raw
    )
), activity_counts AS (
    SELECT count(*) AS row_count, count(COLUMNS(*))
    FROM activity_raw
), filled AS (
    SELECT 'subscribers_raw' AS table_name, *
    FROM (UNPIVOT subscriber_counts ON * EXCLUDE (row_count) INTO NAME column_name VALUE non_null)
    UNION ALL
    SELECT 'activity_raw', *
    FROM (UNPIVOT activity_counts ON * EXCLUDE (row_count) INTO NAME column_name VALUE non_null)
)
SELECT table_name,
       column_name,
       CASE WHEN regexp_matches(column_name, '(id|_count|sent)$') THEN 'integer'
            WHEN suffix(column_name, '_rate') THEN 'float'
            WHEN suffix(column_name, '_at') THEN 'timestamp'
            ELSE 'text'
       END AS data_type,
       row_count,
       non_null,
       non_null = 0 AS is_empty
FROM filled
