SELECT *
FROM latest_subscriber_records
WHERE status = 'active'
