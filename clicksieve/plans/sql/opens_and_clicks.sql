SELECT *
FROM decoded_activity
WHERE subject_type IN ('opens', 'clicks')
