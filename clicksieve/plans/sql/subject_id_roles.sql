SELECT log_name,
       count(*) AS row_count,
       count(*) FILTER (subject_id IS NULL) AS null_subject,
       count(*) FILTER (subject_id = id) AS equals_own_id,
       count(*) FILTER (subject_id::VARCHAR = campaign_id) AS equals_campaign,
       count(*) FILTER (subject_id::VARCHAR = automation_id) AS equals_automation
FROM decoded_activity
GROUP BY log_name
