SELECT *
FROM clean_campaign_events
WHERE subscriber_id IN (SELECT subscriber_id FROM flag_bots_by_rules WHERE rule_bot = 0)
