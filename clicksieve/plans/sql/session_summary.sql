WITH measured AS (
    SELECT unnest(['clks_b4_opn', 'opn_to_first_clk_gap', 'min_clk_time_gap', 'click_counts']) AS measure,
           unnest([clks_b4_opn, opn_to_first_clk_gap, min_clk_time_gap, click_counts]) AS x,
           subscriber_id
    FROM (SELECT * FROM email_sessions UNION ALL BY NAME SELECT NULL AS subscriber_id)
)
SELECT measure,
       count(subscriber_id) - count(x) AS n_missing,
       count(x) AS n,
       avg(x) AS mean_value,
       stddev_samp(x) AS std_dev,
       min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value
FROM measured
GROUP BY measure
