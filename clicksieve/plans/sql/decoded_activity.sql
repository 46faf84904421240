WITH ids AS (
    SELECT properties,
           max(member ->> '$') FILTER (payload_key = 'campaign_id') AS campaign_id,
           max(member ->> '$') FILTER (payload_key = 'automation_id') AS automation_id
    FROM payload_entries
    WHERE json_type(member) = 'VARCHAR' OR regexp_full_match(member::VARCHAR, '-?\d+')
    GROUP BY properties
)
SELECT activity_raw.*,
       CASE WHEN properties IS NULL THEN 'missing'
            WHEN document IS NULL THEN 'malformed'
            WHEN json_type(document) = 'OBJECT' THEN 'dict'
            ELSE 'other'
       END AS payload_kind,
       campaign_id,
       automation_id
FROM activity_raw
LEFT JOIN payloads_as_json USING (properties)
LEFT JOIN ids USING (properties)
