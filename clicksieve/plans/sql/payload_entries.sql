-- The last value under each top-level key of each distinct dict payload.
SELECT properties, payload_key, arg_max(member, place) AS member
FROM (
    SELECT properties,
           unnest(json_keys(document)) AS payload_key,
           unnest(json_extract(document, '$.*')) AS member,
           generate_subscripts(json_keys(document), 1) AS place
    FROM payloads_as_json
    WHERE json_type(document) = 'OBJECT'
)
GROUP BY properties, payload_key
