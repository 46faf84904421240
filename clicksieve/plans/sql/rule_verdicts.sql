SELECT subscriber_id, rule_bot
FROM flag_bots_by_rules
