WITH staged AS (
    SELECT 'raw' AS stage, * FROM raw_subscriber_features
    UNION ALL
    SELECT 'filled', * FROM build_subscriber_features
    UNION ALL BY NAME
    SELECT unnest(['raw', 'filled']) AS stage
), measured AS (
    SELECT stage,
           unnest(['clks_b4_opn_prop', 'opn_to_first_clk_gap_avg', 'min_clk_sec_gap_avg',
                   'click_counts_avg']) AS feature,
           unnest([clks_b4_opn_prop, opn_to_first_clk_gap_avg, min_clk_sec_gap_avg,
                   click_counts_avg]) AS x
    FROM staged
)
SELECT stage,
       feature,
       count(x) AS n,
       avg(x) AS mean_value,
       stddev_samp(x) AS std_dev,
       min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value
FROM measured
GROUP BY stage, feature
