SELECT *
FROM activity_raw
WHERE subscriber_id IN (SELECT id FROM eligible_subscribers)
