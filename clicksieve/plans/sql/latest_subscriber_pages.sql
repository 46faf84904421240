SELECT request_id, export_id, page_cursor, next_cursor, len(records) AS record_count
FROM usable_subscriber_responses
QUALIFY row_number() OVER (PARTITION BY export_id, page_cursor ORDER BY fetched_at DESC, request_id DESC) = 1
