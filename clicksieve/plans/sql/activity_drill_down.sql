SELECT 'subscriber' AS matched_on, *
FROM activity_raw
WHERE subscriber_id = (
    SELECT subscriber_id FROM activity_raw GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
UNION ALL
SELECT 'subject', *
FROM activity_raw
WHERE subject_id = (
    SELECT subject_id FROM activity_raw GROUP BY 1 ORDER BY count(subject_id) DESC, 1 LIMIT 1
)
