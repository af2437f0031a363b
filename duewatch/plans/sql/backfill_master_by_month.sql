-- uses: order_master
SELECT coalesce(strftime(order_purchase_timestamp, '%Y-%m'), 'unknown') AS purchase_period,
       count(*) AS orders, sum(entrego_tarde)::BIGINT AS late_orders, sum(total_price) AS total_price,
       avg(review_score) AS avg_review_score, avg(distancia_aprox) AS avg_distance
FROM order_master
GROUP BY ALL
