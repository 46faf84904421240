SELECT * EXCLUDE (body, document),
       json_extract(document, '$.data[*]') AS records,
       document ->> '$.meta.next_cursor' AS next_cursor
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM subscriber_pages)
WHERE json_type(document, '$.data') = 'ARRAY'
