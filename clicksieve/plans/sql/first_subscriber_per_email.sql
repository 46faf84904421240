SELECT *
FROM rated_subscribers
WHERE id IN (SELECT min(id) FROM subscribers_raw GROUP BY email)
