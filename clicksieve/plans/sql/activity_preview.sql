SELECT row_number() OVER (ORDER BY id) - 1 AS position, *
FROM activity_raw
QUALIFY position IN (0, 1, 2, 3, 4, 1241, 8000)
