SELECT *,
       (clks_b4_opn_prop > 0) IS TRUE AS rule_clks_b4_opn,
       (opn_to_first_clk_gap_avg < 2) IS TRUE AS rule_opn_to_clk,
       (min_clk_sec_gap_avg < 5) IS TRUE AS rule_min_clk_gap,
       (click_counts_avg > 4) IS TRUE AS rule_click_counts,
       (rule_clks_b4_opn OR rule_opn_to_clk OR rule_min_clk_gap OR rule_click_counts)::INTEGER
           AS rule_bot,
       click_counts_avg > 0 AS has_click_signal
FROM build_subscriber_features
