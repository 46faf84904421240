SELECT subject_type,
       log_name,
       count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, subject_type, log_name) AS place
FROM activity_raw
WHERE subject_type IS NOT NULL AND log_name IS NOT NULL
GROUP BY subject_type, log_name
