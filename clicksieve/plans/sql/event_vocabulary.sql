SELECT 'subject_type' AS list_name, subject_type AS term FROM activity_raw
UNION
SELECT 'log_name', log_name FROM activity_raw
UNION
SELECT 'email_log_name', log_name FROM activity_raw WHERE subject_type = 'email'
