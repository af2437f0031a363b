-- uses: refresh_order_master
SELECT customer_state, count(*) AS orders, sum(entrego_tarde)::BIGINT AS late_orders, avg(entrego_tarde) AS late_rate
FROM refresh_order_master
WHERE customer_state IS NOT NULL
GROUP BY customer_state
