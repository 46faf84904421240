SELECT source,
       count(*) AS subscribers,
       count(subscriber_id) AS scored,
       count(*) FILTER (rule_bot = 1) AS flagged,
       flagged / nullif(scored, 0) AS bot_rate
FROM subscribers_raw LEFT JOIN flag_bots_by_rules ON id = subscriber_id
GROUP BY source
