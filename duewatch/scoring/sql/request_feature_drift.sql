-- uses: numeric_feature_values, request_fields
WITH observed AS (
    SELECT feature, NULL AS text, round(value, 6) AS number, true AS in_master FROM numeric_feature_values
    UNION ALL
    SELECT feature, text, NULL, true
    FROM order_master UNPIVOT INCLUDE NULLS (
        text FOR feature IN (seller_state, customer_state, product_category_name_english, payment_type))
    UNION ALL
    SELECT feature, text, round(number, 6), false
    FROM request_fields
    QUALIFY NOT bool_or(fails) OVER (PARTITION BY request_id)
), shapes AS (
    SELECT feature,
           count(coalesce(text, number::VARCHAR)) FILTER (in_master) AS master_values,
           count(coalesce(text, number::VARCHAR)) FILTER (NOT in_master) AS request_values,
           list(DISTINCT text) FILTER (in_master) AS texts,
           list(number ORDER BY number) FILTER (in_master AND number IS NOT NULL) AS numbers
    FROM observed
    GROUP BY feature
), limits AS (
    SELECT * EXCLUDE (numbers), numbers[1] AS lowest, numbers[-1] AS highest,
           [numbers[(k * master_values + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM shapes
), buckets AS (
    SELECT feature, text, len([cut FOR cut IN cuts IF cut < number]) AS bucket,
           count(*) FILTER (in_master) AS learned, count(*) FILTER (NOT in_master) AS sent,
           count(*) FILTER (NOT list_contains(texts, text) OR number NOT BETWEEN lowest AND highest) AS unseen
    FROM observed JOIN limits USING (feature)
    WHERE text IS NOT NULL OR number IS NOT NULL
    GROUP BY ALL
)
SELECT feature, master_values, request_values,
       sum(abs(learned / nullif(master_values, 0) - sent / nullif(request_values, 0))) / 2 AS drift,
       (sum(unseen) FILTER (master_values > 0 AND request_values > 0))::BIGINT AS unseen_values
FROM limits LEFT JOIN buckets USING (feature)
GROUP BY ALL
