SELECT *
FROM flatten_activity_pages
WHERE subscriber_id IN (SELECT id FROM eligible_subscribers)
