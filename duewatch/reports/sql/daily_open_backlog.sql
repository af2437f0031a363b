-- uses: order_master
WITH open_days AS (
    SELECT customer_state, order_estimated_delivery_date::DATE AS promised,
           unnest(generate_series(
               order_purchase_timestamp::DATE,
               least(order_delivered_customer_date::DATE - 1,
                     (SELECT max(order_purchase_timestamp)::DATE FROM order_master)),
               INTERVAL 1 DAY))::DATE AS backlog_date
    FROM order_master
    WHERE customer_state IS NOT NULL AND order_purchase_timestamp IS NOT NULL
      AND (order_delivered_customer_date IS NOT NULL OR order_status IN ('created', 'approved', 'shipped'))
)
SELECT customer_state, backlog_date, count(*) AS open_orders,
       count(*) FILTER (promised < backlog_date) AS overdue_orders
FROM open_days
GROUP BY ALL
