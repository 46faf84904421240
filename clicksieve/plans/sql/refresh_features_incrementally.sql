SELECT subscriber_id, clks_b4_opn_prop, opn_to_first_clk_gap_avg, min_clk_sec_gap_avg,
       click_counts_avg, rule_bot,
       subscriber_id IN (SELECT subscriber_id FROM merged_events WHERE origin = 'fetched') AS touched
FROM {{flag_bots_by_rules over merged_events as clean_campaign_events}}
