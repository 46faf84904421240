SELECT * EXCLUDE (opn_to_first_clk_gap_avg)
FROM raw_subscriber_features
WHERE opn_to_first_clk_gap_avg IS NULL AND click_counts_avg IS NOT NULL
