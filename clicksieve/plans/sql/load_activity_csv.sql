SELECT * EXCLUDE (outcome)
FROM validated_activity_lines
WHERE outcome = 'accepted'
