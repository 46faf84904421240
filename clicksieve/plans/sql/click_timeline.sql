SELECT subscriber_id,
       email_id,
       row_number() OVER in_time_order AS click_no,
       event_time,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER in_time_order)) / 1e6 AS gap_seconds
FROM clean_campaign_events
WHERE subject_type = 'clicks'
WINDOW in_time_order AS (PARTITION BY subscriber_id, email_id ORDER BY event_time NULLS LAST)
