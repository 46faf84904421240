WITH members AS (
    SELECT unnest(['all', CASE WHEN rule_bot = 1 THEN 'bots' ELSE 'without_bots' END]) AS population,
           id, sent, opens_count, clicks_count
    FROM eligible_counters LEFT JOIN rule_verdicts ON id = subscriber_id
)
SELECT population,
       count(id) AS subscribers,
       coalesce(sum(sent), 0)::BIGINT AS sent,
       coalesce(sum(opens_count), 0)::BIGINT AS opens_count,
       coalesce(sum(clicks_count), 0)::BIGINT AS clicks_count,
       100 * sum(clicks_count) / nullif(sum(opens_count), 0) AS ctor
FROM unnest(['all', 'bots', 'without_bots']) AS populations(population)
LEFT JOIN members USING (population)
GROUP BY population
