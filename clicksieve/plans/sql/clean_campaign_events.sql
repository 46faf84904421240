SELECT * EXCLUDE (id)
FROM identified_events
