WITH RECURSIVE walk AS (
    SELECT request_id, export_id, next_cursor, record_count,
           1::BIGINT AS page_no, 0::BIGINT AS records_before, [request_id] AS visited
    FROM latest_subscriber_pages
    WHERE page_cursor IS NULL
    UNION ALL
    SELECT next.request_id, next.export_id, next.next_cursor, next.record_count,
           page_no + 1, records_before + walk.record_count, list_append(visited, next.request_id)
    FROM walk
    JOIN latest_subscriber_pages AS next
        ON next.export_id = walk.export_id AND next.page_cursor = walk.next_cursor
    WHERE NOT list_contains(visited, next.request_id)
)
SELECT request_id, export_id, record_count, page_no, records_before
FROM latest_subscriber_pages LEFT JOIN walk USING (request_id, export_id, record_count)
