SELECT *
FROM usable_activity_responses
QUALIFY row_number() OVER (PARTITION BY subscriber_id, page ORDER BY fetched_at DESC, request_id DESC) = 1
