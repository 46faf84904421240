SELECT subscriber_id, automation_id, count(*) AS row_count
FROM opens_and_clicks
WHERE automation_id IS NOT NULL
GROUP BY subscriber_id, automation_id
