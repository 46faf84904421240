SELECT DISTINCT ON (id) *
FROM identified_events
