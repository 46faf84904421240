SELECT features.*, id IS NOT NULL AS is_listed, ctor, tier
FROM build_subscriber_features AS features
LEFT JOIN rated_subscribers ON subscriber_id = id
