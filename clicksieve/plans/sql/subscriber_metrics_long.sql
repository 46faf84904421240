SELECT id,
       unnest(['sent', 'opens_count', 'clicks_count', 'open_rate', 'click_rate', 'ctor']) AS variable,
       unnest(['count', 'count', 'count', 'rate', 'rate', 'rate']) AS family,
       unnest([sent, opens_count, clicks_count, open_rate, click_rate, ctor]) AS metric_value
FROM clean_subscribers
