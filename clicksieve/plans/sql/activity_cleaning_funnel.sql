SELECT step_no,
       step,
       count(id) AS row_count,
       count(id) FILTER (subject_type = 'opens') AS open_rows,
       count(id) FILTER (subject_type = 'clicks') AS click_rows,
       count(id) FILTER (payload_kind = 'malformed') AS malformed_rows,
       count(DISTINCT subscriber_id) AS subscribers
FROM (VALUES (1, 'raw'), (2, 'opens_and_clicks'), (3, 'with_campaign')) AS steps(step_no, step)
LEFT JOIN (
    SELECT 1 AS step_no, * FROM decoded_activity
    UNION ALL
    SELECT 2, * FROM opens_and_clicks
    UNION ALL
    SELECT 3, * FROM opens_and_clicks WHERE campaign_id IS NOT NULL
) USING (step_no)
GROUP BY step_no, step
