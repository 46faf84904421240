SELECT subscriber_id,
       sum(clks_b4_opn) / count(*) AS clks_b4_opn_prop,
       sum((opn_to_first_clk_gap * 1e6)::BIGINT) / (count(opn_to_first_clk_gap) * 1e6)
           AS opn_to_first_clk_gap_avg,
       sum((min_clk_time_gap * 1e6)::BIGINT) / (count(min_clk_time_gap) * 1e6)
           AS min_clk_sec_gap_avg,
       sum(click_counts) / count(click_counts) AS click_counts_avg
FROM email_sessions
GROUP BY subscriber_id
