WITH observed AS (
    SELECT variable, metric_value AS x
    FROM subscriber_metrics_long
    WHERE variable IN ('ctor', 'sent') AND isfinite(metric_value)
), spans AS (
    SELECT variable,
           CASE variable WHEN 'ctor' THEN 60 ELSE 100 END AS bins,
           min(x) - CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS lo,
           max(x) + CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS hi
    FROM observed
    GROUP BY variable
), binned AS (
    SELECT variable, least(floor(((x - lo) * bins) / (hi - lo)), bins - 1)::INTEGER AS bin, count(*) AS n
    FROM observed JOIN spans USING (variable)
    GROUP BY ALL
)
SELECT variable,
       bin,
       lo + bin * (hi - lo) / bins AS bin_start,
       lo + (bin + 1) * (hi - lo) / bins AS bin_end,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(bins))::INTEGER AS bin FROM spans)
LEFT JOIN binned USING (variable, bin)
