SELECT * EXCLUDE (body, document), json_extract(document, '$.data[*]') AS records
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM activity_pages)
WHERE http_status = 200 AND json_type(document, '$.data') = 'ARRAY'
