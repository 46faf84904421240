SELECT * EXCLUDE (request_id)
FROM activity_entries
WHERE request_id IN (SELECT request_id FROM latest_activity_pages)
