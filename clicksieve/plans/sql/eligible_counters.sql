SELECT id, sent, opens_count, clicks_count
FROM subscribers_raw JOIN eligible_subscribers USING (id)
