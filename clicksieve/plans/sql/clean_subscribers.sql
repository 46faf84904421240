SELECT id, email, source, sent, opens_count, clicks_count, open_rate, click_rate, subscribed_at,
       ctor, tier
FROM first_subscriber_per_email
WHERE sent > 0 AND ctor IS NOT NULL
