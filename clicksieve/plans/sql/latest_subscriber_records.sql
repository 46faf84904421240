SELECT * EXCLUDE (request_id, position, export_id, fetched_at)
FROM flatten_subscriber_pages
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, position DESC) = 1
