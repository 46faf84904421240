WITH boxed AS (
    SELECT variable,
           metric_value AS x,
           quantile_cont(metric_value, 0.25) OVER same_variable AS p25,
           quantile_cont(metric_value, 0.5) OVER same_variable AS p50,
           quantile_cont(metric_value, 0.75) OVER same_variable AS p75
    FROM subscriber_metrics_long
    WHERE isfinite(metric_value)
    WINDOW same_variable AS (PARTITION BY variable)
)
SELECT variable,
       count(*) AS n,
       p25, p50, p75,
       least(p25, min(x) FILTER (x >= p25 - 1.5 * (p75 - p25))) AS whisker_low,
       greatest(p75, max(x) FILTER (x <= p75 + 1.5 * (p75 - p25))) AS whisker_high,
       count(*) FILTER (x < p25 - 1.5 * (p75 - p25) OR x > p75 + 1.5 * (p75 - p25)) AS outliers
FROM boxed
GROUP BY variable, p25, p50, p75
