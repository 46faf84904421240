SELECT * REPLACE (nullif(email, '') AS email, nullif(source, '') AS source)
FROM clean_subscribers
