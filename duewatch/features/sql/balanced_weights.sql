-- uses: target_balance
WITH held_out AS (
    SELECT *, (orders + 4) // 5 AS test_rows, round(test_rows * late_count / nullif(orders, 0))::BIGINT AS test_late
    FROM target_balance
), classes AS (
    SELECT 1 AS entrego_tarde, late_count - test_late AS class_rows FROM held_out
    UNION ALL
    SELECT 0, on_time_count - (test_rows - test_late) FROM held_out
)
SELECT entrego_tarde, class_rows, (sum(class_rows) OVER ())::BIGINT AS train_rows,
       train_rows / (class_rows * count(*) OVER ()) AS weight, train_rows / count(*) OVER () AS total_weight
FROM classes
WHERE class_rows > 0
