-- uses: order_master
SELECT grouping(origin, destination, category, payment)::INT AS rolled_up,
       coalesce(origin, '*') AS seller_state,
       coalesce(destination, '*') AS customer_state,
       coalesce(category, '*') AS product_category_name_english,
       coalesce(payment, '*') AS payment_type,
       count(*) AS orders, sum(entrego_tarde)::BIGINT AS late_orders, avg(entrego_tarde) AS late_rate,
       avg(review_score) AS avg_review_score
FROM (
    SELECT coalesce(seller_state, 'unknown') AS origin, coalesce(customer_state, 'unknown') AS destination,
           product_category_name_english AS category, payment_type AS payment, entrego_tarde, review_score
    FROM order_master
)
GROUP BY CUBE (origin, destination, category, payment)
HAVING count(*) > 0
