WITH given AS (
    SELECT o.order_id, avg(r.review_score) AS score, count(r.review_id) AS review_count
    FROM market_orders o
    LEFT JOIN order_reviews r ON r.order_id = o.order_id
    WHERE o.order_id IN (SELECT order_id FROM order_items)
    GROUP BY o.order_id
)
SELECT order_id, coalesce(score, (SELECT median(score) FROM given)) AS review_score, review_count,
       score IS NULL AS score_imputed
FROM given
