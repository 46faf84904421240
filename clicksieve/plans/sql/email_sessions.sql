WITH clicked AS (
    SELECT subscriber_id, email_id, min(event_time) AS first_clk_time,
           min(gap_seconds) AS min_clk_time_gap, count(*) AS click_counts
    FROM click_timeline
    GROUP BY subscriber_id, email_id
), opened AS (
    SELECT subscriber_id, email_id, min(event_time) AS first_opn_time
    FROM clean_campaign_events
    WHERE subject_type = 'opens'
    GROUP BY subscriber_id, email_id
)
SELECT subscriber_id,
       email_id,
       first_clk_time,
       first_opn_time,
       coalesce(first_clk_time < coalesce(first_opn_time, 'infinity'), false)::INTEGER AS clks_b4_opn,
       CASE WHEN first_clk_time >= first_opn_time
            THEN (epoch_us(first_clk_time) - epoch_us(first_opn_time)) / 1e6
       END AS opn_to_first_clk_gap,
       min_clk_time_gap,
       click_counts
FROM clicked FULL JOIN opened USING (subscriber_id, email_id)
