SELECT click_counts, count(*) AS sessions
FROM email_sessions
WHERE click_counts IS NOT NULL AND min_clk_time_gap IS NULL
GROUP BY click_counts
