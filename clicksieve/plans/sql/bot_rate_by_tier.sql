SELECT coalesce(tier, 'none') AS tier,
       count(*) AS scored,
       count(*) FILTER (has_click_signal) AS with_clicks,
       count(*) FILTER (rule_bot = 1) AS flagged,
       flagged / scored AS bot_rate,
       flagged / nullif(sum(flagged) OVER (), 0) AS share_of_bots
FROM features_with_ctor JOIN flag_bots_by_rules USING (subscriber_id)
GROUP BY 1
