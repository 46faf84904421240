SELECT subject_type, created_at AS event_time, subscriber_id, campaign_id AS email_id, origin
FROM merge_refetched_activity
WHERE subject_type IN ('opens', 'clicks') AND campaign_id IS NOT NULL
