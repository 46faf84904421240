SELECT email_id,
       count(DISTINCT subscriber_id) FILTER (subject_type = 'opens') AS openers,
       count(DISTINCT subscriber_id) FILTER (subject_type = 'clicks') AS clickers,
       100 * clickers / nullif(openers, 0) AS ctor,
       count(DISTINCT subscriber_id) FILTER (subject_type = 'opens' AND rule_bot = 0)
           AS human_openers,
       count(DISTINCT subscriber_id) FILTER (subject_type = 'clicks' AND rule_bot = 0)
           AS human_clickers,
       100 * human_clickers / nullif(human_openers, 0) AS human_ctor
FROM clean_campaign_events JOIN flag_bots_by_rules USING (subscriber_id)
GROUP BY email_id
