SELECT file_kind,
       file_id,
       count(outcome) AS record_count,
       count(*) FILTER (outcome = 'bad_header') AS bad_header,
       count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
       count(*) FILTER (outcome = 'bad_value') AS bad_value,
       count(*) FILTER (outcome = 'accepted') AS accepted
FROM (
    SELECT 'subscribers' AS file_kind, file_id, outcome
    FROM subscriber_csv_lines LEFT JOIN validated_subscriber_lines USING (file_id, line_no)
    UNION ALL
    SELECT 'activity', file_id, outcome
    FROM activity_csv_lines LEFT JOIN validated_activity_lines USING (file_id, line_no)
)
GROUP BY file_kind, file_id
