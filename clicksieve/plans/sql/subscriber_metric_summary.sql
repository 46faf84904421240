WITH grouped AS (
    SELECT unnest([tier, 'all']) AS tier, variable, metric_value
    FROM subscriber_metrics_long JOIN clean_subscribers USING (id)
    UNION ALL
    SELECT 'all', unnest(['sent', 'opens_count', 'clicks_count', 'open_rate', 'click_rate', 'ctor']), NULL
)
SELECT tier,
       variable,
       count(*) FILTER (isinf(metric_value)) AS n_infinite,
       count(x) AS n,
       avg(x) AS mean_value,
       stddev_samp(x) AS std_dev,
       min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value
FROM (SELECT *, CASE WHEN isfinite(metric_value) THEN metric_value END AS x FROM grouped)
WHERE tier IS NOT NULL
GROUP BY tier, variable
