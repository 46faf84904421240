SELECT *,
       CASE WHEN opens_count <> 0 THEN (clicks_count::DOUBLE / opens_count) * 100
            WHEN opens_count = 0 AND clicks_count > 0 THEN 'inf'::DOUBLE
            WHEN opens_count = 0 AND clicks_count < 0 THEN '-inf'::DOUBLE
       END AS ctor,
       CASE WHEN ctor = 0 THEN 'low'
            WHEN ctor > 0 AND ctor < 65 THEN 'mid'
            WHEN ctor >= 65 THEN 'high'
       END AS tier
FROM subscribers_raw
