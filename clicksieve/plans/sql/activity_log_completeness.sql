WITH landed AS (
    SELECT subscriber_id,
           count(*) AS page_total,
           sum(len(records)) AS entry_total,
           count(*) FILTER (page = place) AS unbroken,
           bool_or(page = place AND len(records) < 100) AS has_end
    FROM (
        SELECT *, row_number() OVER (PARTITION BY subscriber_id, page >= 1 ORDER BY page) AS place
        FROM latest_activity_pages
    )
    GROUP BY subscriber_id
)
SELECT subscriber_id,
       responses,
       coalesce(page_total, 0) AS page_count,
       coalesce(entry_total, 0)::BIGINT AS entry_count,
       has_end IS TRUE AS is_complete,
       CASE WHEN NOT is_complete THEN coalesce(unbroken, 0) + 1 END::INTEGER AS next_page
FROM (SELECT subscriber_id, count(*) AS responses FROM activity_pages GROUP BY subscriber_id)
LEFT JOIN landed USING (subscriber_id)
