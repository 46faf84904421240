SELECT subscriber_id,
       as_fetched.rule_bot,
       as_fetched.min_clk_sec_gap_avg,
       as_fetched.click_counts_avg,
       once.rule_bot AS rule_bot_once,
       once.min_clk_sec_gap_avg AS min_clk_sec_gap_avg_once,
       once.click_counts_avg AS click_counts_avg_once
FROM flag_bots_by_rules AS as_fetched
JOIN {{flag_bots_by_rules over distinct_events as clean_campaign_events}} AS once
    USING (subscriber_id)
WHERE as_fetched.rule_bot <> once.rule_bot
