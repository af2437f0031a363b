-- uses: numeric_feature_values
WITH placed AS (
    SELECT feature, entrego_tarde, round(value, 6) AS rounded,
           rank() OVER (PARTITION BY feature ORDER BY rounded NULLS LAST) - 1 AS smaller,
           count(value) OVER (PARTITION BY feature) AS known
    FROM numeric_feature_values
)
SELECT feature, (CASE WHEN rounded IS NULL THEN 0 ELSE 1 + 10 * smaller // known END)::INT AS decile,
       count(*) AS orders, sum(entrego_tarde)::BIGINT AS late_orders, avg(entrego_tarde) AS late_rate,
       min(rounded) AS min_value, max(rounded) AS max_value
FROM placed
GROUP BY ALL
