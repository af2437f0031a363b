-- uses: order_master
WITH delivered AS (
    SELECT seller_state, customer_state, entrego_tarde,
           (epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 86400 AS duration,
           (epoch(order_estimated_delivery_date) - epoch(order_purchase_timestamp)) / 86400 AS promised
    FROM order_master
    WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL AND duration >= 0 AND promised IS NOT NULL
), routes AS (
    SELECT seller_state, customer_state, count(*) AS orders, median(duration) AS median_days,
           avg(promised) AS avg_promised_days, avg(1 - entrego_tarde) AS on_time_rate,
           ceil(list(duration ORDER BY duration)[(count(*) * 95 + 99) // 100])::INT AS suggested_days
    FROM delivered
    GROUP BY seller_state, customer_state
    HAVING count(*) >= 30
)
SELECT routes.*, avg((duration <= suggested_days)::INT) AS suggested_coverage
FROM routes JOIN delivered USING (seller_state, customer_state)
GROUP BY ALL
