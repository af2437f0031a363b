-- uses: order_master
SELECT *,
       CASE WHEN order_status IN ('canceled', 'unavailable') THEN 'closed'
            WHEN order_status IN ('delivered', 'returned') THEN 'date_missing'
            WHEN days_overdue > 0 THEN 'overdue'
            WHEN days_overdue <= 0 THEN 'in_time'
            ELSE 'no_promise' END AS verdict
FROM (
    SELECT order_id, order_status,
           floor((epoch(max(order_purchase_timestamp) OVER ()) - epoch(order_estimated_delivery_date)) / 86400)::INT
               AS days_overdue
    FROM order_master
    QUALIFY order_delivered_customer_date IS NULL
)
