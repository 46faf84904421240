WITH last_requests AS (
    SELECT subscriber_id, http_status AS last_status
    FROM activity_pages
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY fetched_at DESC, request_id DESC) = 1
)
SELECT subscriber_id,
       coalesce(next_page, 1) AS next_page,
       coalesce(responses, 0) AS responses,
       last_status,
       CASE WHEN last_status BETWEEN 401 AND 499 AND last_status NOT IN (408, 429) THEN 'skip'
            ELSE 'fetch'
       END AS next_action
FROM (SELECT id AS subscriber_id FROM eligible_subscribers)
LEFT JOIN activity_log_completeness USING (subscriber_id)
LEFT JOIN last_requests USING (subscriber_id)
WHERE is_complete IS NOT TRUE
