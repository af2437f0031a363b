-- uses: numeric_feature_values
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY round(value, 6) NULLS LAST)
              + (count(*) OVER (PARTITION BY feature, round(value, 6)) - 1) / 2 AS mid_rank
    FROM numeric_feature_values
)
SELECT feature, count(value) AS orders, count(value) FILTER (entrego_tarde = 1) AS late_orders,
       avg(value) FILTER (entrego_tarde = 1) AS mean_late, avg(value) FILTER (entrego_tarde = 0) AS mean_on_time,
       (sum(mid_rank) FILTER (entrego_tarde = 1 AND value IS NOT NULL) - late_orders * (late_orders + 1) / 2)
           / nullif(late_orders * (count(value) - late_orders), 0) AS roc_auc
FROM ranked
GROUP BY feature
