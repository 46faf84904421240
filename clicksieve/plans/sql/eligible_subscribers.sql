SELECT id, ctor
FROM rated_subscribers
WHERE sent > 0 AND ctor IS NOT NULL
