WITH with_quartiles AS (
    SELECT *,
           quantile_cont(clks_b4_opn_prop, [0.25, 0.5, 0.75]) OVER () AS prop,
           quantile_cont(min_clk_sec_gap_avg, [0.25, 0.5, 0.75]) OVER () AS gap,
           quantile_cont(click_counts_avg, [0.25, 0.5, 0.75]) OVER () AS clicks
    FROM build_subscriber_features
)
SELECT subscriber_id,
       (clks_b4_opn_prop - prop[2]) / coalesce(nullif(prop[3] - prop[1], 0), 1) AS prop_scaled,
       (min_clk_sec_gap_avg - gap[2]) / coalesce(nullif(gap[3] - gap[1], 0), 1) AS gap_scaled,
       (click_counts_avg - clicks[2]) / coalesce(nullif(clicks[3] - clicks[1], 0), 1) AS clicks_scaled
FROM with_quartiles
