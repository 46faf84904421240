WITH listed AS (
    SELECT * EXCLUDE (records), unnest(records) AS entry,
           generate_subscripts(records, 1)::INTEGER AS position
    FROM usable_activity_responses
), members AS (
    SELECT *,
           CASE WHEN json_type(entry -> name) = 'VARCHAR' THEN entry ->> name END AS as_text,
           nullif((entry -> name)::VARCHAR, 'null') AS as_json,
           try_cast(regexp_extract(entry ->> name, '^[-+]?\d+$') AS BIGINT) AS as_integer,
           try_cast(regexp_extract(entry ->> name, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$')
               AS TIMESTAMP) AS as_time
    FROM (SELECT *, unnest(list_append(json_keys(entry), 'id')) AS name FROM listed)
)
SELECT max(as_integer) FILTER (name = 'id') AS id,
       max(as_text) FILTER (name = 'log_name') AS log_name,
       max(as_integer) FILTER (name = 'subject_id') AS subject_id,
       max(as_text) FILTER (name = 'subject_type') AS subject_type,
       max(as_json) FILTER (name = 'properties') AS properties,
       max(as_time) FILTER (name = 'created_at') AS created_at,
       max(as_time) FILTER (name = 'updated_at') AS updated_at,
       subscriber_id,
       max(entry ->> '$.properties.campaign_id')
           FILTER (json_type(entry, '$.properties.campaign_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT'))
           AS campaign_id,
       page, position, request_id
FROM members
GROUP BY subscriber_id, page, position, request_id
