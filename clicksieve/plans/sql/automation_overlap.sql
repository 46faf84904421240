SELECT count(*) AS automation_subscribers,
       count(campaigned.subscriber_id) AS also_campaign,
       automation_subscribers - also_campaign AS automation_only
FROM (SELECT DISTINCT subscriber_id FROM automation_repeats) AS automated
LEFT JOIN (SELECT DISTINCT subscriber_id FROM clean_campaign_events) AS campaigned
    ON automated.subscriber_id = campaigned.subscriber_id
