SELECT count(*) AS subscribers,
       count(*) - count(opn_to_first_clk_gap_avg) AS latency_missing,
       count(*) - count(min_clk_sec_gap_avg) AS gap_missing,
       count(*) - count(click_counts_avg) AS clicks_missing,
       quantile_cont(opn_to_first_clk_gap_avg, 0.5) AS latency_median,
       quantile_cont(min_clk_sec_gap_avg, 0.97) AS gap_p97,
       quantile_cont(min_clk_sec_gap_avg, 0.99) AS gap_p99
FROM raw_subscriber_features
