SELECT * EXCLUDE (is_listed, tier), click_counts_avg > 0 AS has_click_signal
FROM features_with_ctor
