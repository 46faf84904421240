WITH missing AS (
    SELECT export_id, NULL AS page_cursor FROM subscriber_pages
    UNION
    SELECT export_id, next_cursor FROM latest_subscriber_pages
    EXCEPT
    SELECT export_id, page_cursor FROM latest_subscriber_pages
), landed AS (
    SELECT export_id, count(*) AS page_total, sum(record_count) AS record_total,
           bool_or(next_cursor IS NULL) AS has_last_page
    FROM latest_subscriber_pages
    GROUP BY export_id
)
SELECT export_id,
       responses,
       coalesce(page_total, 0) AS page_count,
       coalesce(record_total, 0)::BIGINT AS record_count,
       has_last_page IS TRUE AS reached_end,
       coalesce(missing_total, 0) AS missing_pages,
       reached_end AND missing_pages = 0 AS is_complete
FROM (SELECT export_id, count(*) AS responses FROM subscriber_pages GROUP BY export_id)
LEFT JOIN landed USING (export_id)
LEFT JOIN (SELECT export_id, count(*) AS missing_total FROM missing GROUP BY export_id) USING (export_id)
