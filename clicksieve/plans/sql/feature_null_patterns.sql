WITH measured AS (
    SELECT opn_to_first_clk_gap_avg IS NULL AS latency_missing,
           min_clk_sec_gap_avg IS NULL AS gap_missing,
           click_counts_avg IS NULL AS clicks_missing,
           unnest(['clks_b4_opn_prop', 'opn_to_first_clk_gap_avg', 'min_clk_sec_gap_avg',
                   'click_counts_avg']) AS feature,
           unnest([clks_b4_opn_prop, opn_to_first_clk_gap_avg, min_clk_sec_gap_avg,
                   click_counts_avg]) AS x
    FROM raw_subscriber_features
)
SELECT latency_missing, gap_missing, clicks_missing, feature,
       count(*) AS subscribers,
       count(x) AS n,
       avg(x) AS mean_value,
       stddev_samp(x) AS std_dev,
       min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value
FROM measured
GROUP BY ALL
