-- uses: order_master
SELECT seller_state, customer_state, count(*) AS orders, sum(entrego_tarde)::BIGINT AS late_orders,
       avg(entrego_tarde) AS late_rate, avg(dias_retraso) FILTER (entrego_tarde = 1) AS avg_days_late,
       row_number() OVER (ORDER BY avg(entrego_tarde) DESC, seller_state, customer_state)::INT AS rank
FROM order_master
WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY seller_state, customer_state
HAVING count(*) >= 30
