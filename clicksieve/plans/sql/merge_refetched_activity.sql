SELECT id, log_name, subject_id, subject_type, campaign_id, created_at, updated_at, subscriber_id,
       'stored' AS origin
FROM decoded_activity
UNION ALL
SELECT id, log_name, subject_id, subject_type, campaign_id, created_at, updated_at, subscriber_id,
       'fetched'
FROM flatten_activity_pages
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM activity_raw)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY subscriber_id, page, position) = 1
