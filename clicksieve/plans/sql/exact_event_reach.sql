SELECT subject_type, email_id, count(*) AS row_count, count(DISTINCT subscriber_id) AS subscribers
FROM clean_campaign_events
GROUP BY subject_type, ROLLUP (email_id)
