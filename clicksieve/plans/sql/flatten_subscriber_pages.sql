WITH listed AS (
    SELECT * EXCLUDE (records), unnest(records) AS entry,
           generate_subscripts(records, 1)::INTEGER AS position
    FROM usable_subscriber_responses
), members AS (
    SELECT *,
           CASE WHEN json_type(entry -> name) = 'VARCHAR' THEN entry ->> name END AS as_text,
           nullif((entry -> name)::VARCHAR, 'null') AS as_json,
           try_cast(regexp_extract(entry ->> name, '^[-+]?\d+$') AS BIGINT) AS as_integer,
           try_cast(regexp_extract(entry ->> name, '^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$') AS DOUBLE)
               AS as_rate,
           try_cast(regexp_extract(entry ->> name, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$')
               AS TIMESTAMP) AS as_time
    FROM (SELECT *, unnest(list_append(json_keys(entry), 'id')) AS name FROM listed)
)
SELECT request_id, position, export_id, fetched_at,
       max(as_integer) FILTER (name = 'id') AS id,
       max(as_text) FILTER (name = 'email') AS email,
       max(as_text) FILTER (name = 'status') AS status,
       max(as_text) FILTER (name = 'source') AS source,
       max(as_integer) FILTER (name = 'sent') AS sent,
       max(as_integer) FILTER (name = 'opens_count') AS opens_count,
       max(as_integer) FILTER (name = 'clicks_count') AS clicks_count,
       max(as_rate) FILTER (name = 'open_rate') AS open_rate,
       max(as_rate) FILTER (name = 'click_rate') AS click_rate,
       max(as_text) FILTER (name = 'ip_address') AS ip_address,
       max(as_time) FILTER (name = 'subscribed_at') AS subscribed_at,
       max(as_time) FILTER (name = 'unsubscribed_at') AS unsubscribed_at,
       max(as_time) FILTER (name = 'created_at') AS created_at,
       max(as_time) FILTER (name = 'updated_at') AS updated_at,
       max(as_json) FILTER (name = 'fields') AS fields,
       max(as_json) FILTER (name = 'groups') AS groups,
       max(as_time) FILTER (name = 'opted_in_at') AS opted_in_at,
       max(as_text) FILTER (name = 'optin_ip') AS optin_ip
FROM members
GROUP BY request_id, position, export_id, fetched_at
