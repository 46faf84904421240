SELECT *, CASE WHEN id IN (SELECT id FROM subscribers_raw) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM export_active_subscribers
UNION ALL BY NAME
SELECT *, 'kept' AS outcome
FROM subscribers_raw
WHERE id NOT IN (SELECT id FROM latest_subscriber_records)
