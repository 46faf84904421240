WITH observed AS (
    UNPIVOT (SELECT * EXCLUDE (subscriber_id) FROM build_subscriber_features)
    ON * INTO NAME feature VALUE x
), spans AS (
    SELECT feature,
           50 AS bins,
           min(x) - CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS lo,
           max(x) + CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS hi
    FROM observed
    GROUP BY feature
), binned AS (
    SELECT feature, least(floor(((x - lo) * bins) / (hi - lo)), bins - 1)::INTEGER AS bin, count(*) AS n
    FROM observed JOIN spans USING (feature)
    GROUP BY ALL
)
SELECT feature,
       bin,
       lo + bin * (hi - lo) / bins AS bin_start,
       lo + (bin + 1) * (hi - lo) / bins AS bin_end,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(bins))::INTEGER AS bin FROM spans)
LEFT JOIN binned USING (feature, bin)
