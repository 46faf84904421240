WITH timed AS (
    SELECT clks_b4_opn,
           (epoch_us(first_clk_time) - epoch_us(first_opn_time))::DECIMAL(20, 0) * 0.000001 AS latency
    FROM email_sessions
), measured AS (
    SELECT 'clks_b4_opn' AS measure, clks_b4_opn::DECIMAL(20, 6) AS observed FROM timed
    UNION ALL
    SELECT 'signed_latency', latency::DECIMAL(20, 6) FROM timed WHERE latency IS NOT NULL
    UNION ALL
    SELECT 'opn_to_first_clk_gap', latency::DECIMAL(20, 6) FROM timed WHERE latency >= 0
)
SELECT measure,
       observed,
       count(*) AS sessions,
       row_number() OVER (PARTITION BY measure ORDER BY count(*) DESC, observed) AS place
FROM measured
GROUP BY measure, observed
