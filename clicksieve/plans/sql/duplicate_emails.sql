SELECT id, email, min(id) OVER same_email AS kept_id, count(*) OVER same_email AS group_size
FROM subscribers_raw
WINDOW same_email AS (PARTITION BY email)
QUALIFY id <> kept_id
