SELECT subscriber_id,
       clks_b4_opn_prop,
       coalesce(opn_to_first_clk_gap_avg, (SELECT latency_median FROM feature_fill_values))
           AS opn_to_first_clk_gap_avg,
       coalesce(min_clk_sec_gap_avg, (SELECT gap_p99 FROM feature_fill_values))
           AS min_clk_sec_gap_avg,
       coalesce(click_counts_avg, 0) AS click_counts_avg
FROM raw_subscriber_features
