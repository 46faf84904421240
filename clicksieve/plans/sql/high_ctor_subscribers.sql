SELECT *
FROM clean_subscribers
WHERE ctor > 65
