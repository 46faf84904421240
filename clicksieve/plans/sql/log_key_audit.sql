SELECT count(*) AS row_count,
       count(*) - count(DISTINCT id) AS repeated_ids,
       count(*) - count(DISTINCT coalesce(subject_id::VARCHAR, 'null')) AS repeated_subject_ids,
       count(DISTINCT subscriber_id) AS subscribers,
       count(*) FILTER ((created_at = updated_at) IS NOT TRUE) AS time_mismatches,
       time_mismatches = 0 AS times_identical
FROM activity_raw
