WITH predictions AS (
    UNPIVOT (
        SELECT flags.*, (tier = 'high') IS TRUE AS high_tier
        FROM flag_bots_by_rules AS flags JOIN features_with_ctor USING (subscriber_id)
    )
    ON rule_clks_b4_opn, rule_opn_to_clk, rule_min_clk_gap, rule_click_counts, high_tier
    INTO NAME predictor VALUE predicted
)
SELECT predictor,
       count(*) FILTER (rule_bot = 0 AND NOT predicted) AS tn,
       count(*) FILTER (rule_bot = 0 AND predicted) AS fp,
       count(*) FILTER (rule_bot = 1 AND NOT predicted) AS fn,
       count(*) FILTER (rule_bot = 1 AND predicted) AS tp,
       tp / greatest(tp + fp, 1) AS bot_precision,
       tp / greatest(tp + fn, 1) AS bot_recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS bot_f1
FROM unnest(['rule_clks_b4_opn', 'rule_opn_to_clk', 'rule_min_clk_gap', 'rule_click_counts',
             'high_tier']) AS predictors(predictor)
LEFT JOIN predictions USING (predictor)
GROUP BY predictor
