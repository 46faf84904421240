SELECT CASE WHEN id IN (SELECT id FROM eligible_subscribers) THEN 'eligible'
            WHEN id IN (SELECT id FROM subscribers_raw) THEN 'ineligible'
            ELSE 'unlisted'
       END AS listing,
       CASE WHEN id IN (SELECT subscriber_id FROM click_timeline) THEN 'clicks'
            WHEN id IN (SELECT subscriber_id FROM clean_campaign_events) THEN 'opens_only'
            WHEN id IN (SELECT subscriber_id FROM activity_raw) THEN 'other_events'
            ELSE 'no_log'
       END AS evidence,
       count(*) AS subscribers
FROM (SELECT id FROM subscribers_raw UNION SELECT subscriber_id FROM activity_raw)
GROUP BY 1, 2
