-- uses: order_master
SELECT customer_state, avg(entrego_tarde) AS late_rate, count(*) AS orders,
       row_number() OVER (ORDER BY avg(entrego_tarde) DESC, customer_state)::INT AS rank
FROM order_master
WHERE customer_state IS NOT NULL
GROUP BY customer_state
