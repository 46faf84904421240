SELECT id, subscriber_id, payload_kind, campaign_id, automation_id
FROM decoded_activity
