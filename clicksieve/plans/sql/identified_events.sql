SELECT id, subject_type, created_at AS event_time, subscriber_id, campaign_id AS email_id
FROM opens_and_clicks
WHERE campaign_id IS NOT NULL
