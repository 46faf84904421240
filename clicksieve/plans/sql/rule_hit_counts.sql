WITH hits AS (
    SELECT subscriber_id, rule_name, count(*) OVER (PARTITION BY subscriber_id) AS rules_hit
    FROM (
        UNPIVOT (SELECT * FROM flag_bots_by_rules)
        ON rule_clks_b4_opn, rule_opn_to_clk, rule_min_clk_gap, rule_click_counts
        INTO NAME rule_name VALUE holds
    )
    WHERE holds
)
SELECT rule_name, count(subscriber_id) AS hits, count(*) FILTER (rules_hit = 1) AS sole_hits
FROM unnest(['rule_clks_b4_opn', 'rule_opn_to_clk', 'rule_min_clk_gap', 'rule_click_counts', 'any'])
    AS rules(rule_name)
LEFT JOIN (SELECT * FROM hits UNION SELECT subscriber_id, 'any', rules_hit FROM hits)
    USING (rule_name)
GROUP BY rule_name
