WITH classes AS (
    SELECT rule_bot AS label, count(*) AS size, (sum(size) OVER ())::BIGINT AS n, (n + 4) // 5 AS places
    FROM flag_bots_by_rules
    GROUP BY rule_bot
), shared_out AS (
    SELECT label,
           size,
           places * size // n
               + (row_number() OVER (ORDER BY places * size % n DESC, label)
                  <= places - sum(places * size // n) OVER ())::INTEGER AS test_rows
    FROM classes
)
SELECT label,
       size - test_rows AS train_rows,
       test_rows,
       sum(train_rows) OVER () / nullif(count(nullif(train_rows, 0)) OVER () * train_rows, 0) AS weight
FROM shared_out
