SELECT * EXCLUDE (outcome)
FROM validated_subscriber_lines
WHERE outcome = 'accepted'
