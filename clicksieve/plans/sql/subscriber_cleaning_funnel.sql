SELECT *, coalesce(lag(row_count) OVER (ORDER BY step_no) - row_count, 0) AS dropped
FROM (VALUES
    (1, 'raw', (SELECT count(*) FROM subscribers_raw)),
    (2, 'unique_email', (SELECT count(*) FROM first_subscriber_per_email)),
    (3, 'sent', (SELECT count(*) FROM first_subscriber_per_email WHERE sent > 0)),
    (4, 'defined_ctor', (SELECT count(*) FROM clean_subscribers))
) AS steps(step_no, step, row_count)
