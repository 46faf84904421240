SELECT log_name,
       payload_key,
       count(*) AS row_count,
       count(*) FILTER (json_type(member) = 'NULL') AS none_count
FROM activity_raw JOIN payload_entries USING (properties)
GROUP BY log_name, payload_key
