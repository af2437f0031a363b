-- uses: order_master
WITH due AS (
    SELECT seller_state, customer_state, order_estimated_delivery_date::DATE AS due_date,
           count(*) AS orders, sum(entrego_tarde)::BIGINT AS late_orders
    FROM order_master
    GROUP BY ALL
)
SELECT d.*, sum(past.orders)::BIGINT AS window_orders, sum(past.late_orders)::BIGINT AS window_late,
       sum(past.late_orders) / sum(past.orders) AS window_late_rate
FROM due d
JOIN due past ON past.seller_state = d.seller_state AND past.customer_state = d.customer_state
             AND past.due_date BETWEEN d.due_date - 27 AND d.due_date
GROUP BY ALL
