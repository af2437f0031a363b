-- uses: order_master
WITH rates AS (
    SELECT entrego_tarde AS late, avg(entrego_tarde) OVER () AS overall,
           avg(entrego_tarde) OVER (PARTITION BY seller_state, customer_state) AS route,
           avg(entrego_tarde) OVER (PARTITION BY product_category_name_english) AS category,
           avg(entrego_tarde) OVER (PARTITION BY purchase_month) AS month
    FROM order_master
), scored AS (
    SELECT *, rank() OVER (PARTITION BY scorer ORDER BY score)
              + (count(*) OVER (PARTITION BY scorer, score) - 1) / 2 AS mid_rank
    FROM rates UNPIVOT (score FOR scorer IN (route, category, month))
), measured AS (
    SELECT scorer,
           count(*) FILTER (score > overall AND late = 1) AS true_positives,
           count(*) FILTER (score > overall AND late = 0) AS false_positives,
           count(*) FILTER (score <= overall AND late = 1) AS false_negatives,
           count(*) FILTER (score <= overall AND late = 0) AS true_negatives,
           coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS "precision",
           coalesce(true_positives / nullif(sum(late), 0), 0) AS recall,
           coalesce(2 * true_positives / nullif(true_positives + false_positives + sum(late), 0), 0) AS f1,
           (sum(mid_rank * late) - sum(late) * (sum(late) + 1) / 2) / nullif(sum(late) * sum(1 - late), 0) AS roc_auc
    FROM scored
    GROUP BY scorer
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, list_position(['route', 'category', 'month'], scorer)) = 1 AS is_best
FROM measured
