-- uses: order_master
WITH firsts AS (
    SELECT customer_unique_id, order_purchase_timestamp AS first_at, entrego_tarde AS first_order_late
    FROM order_master
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) = 1
), followed AS (
    SELECT date_trunc('quarter', first_at)::DATE AS cohort_start, first_order_late,
           EXISTS (
               SELECT 1 FROM order_master later
               WHERE later.customer_unique_id = firsts.customer_unique_id
                 AND later.order_purchase_timestamp > first_at
                 AND later.order_purchase_timestamp <= first_at + INTERVAL 180 DAY
           ) AS returned
    FROM firsts
    WHERE first_at + INTERVAL 180 DAY <= (SELECT max(order_purchase_timestamp) FROM order_master)
)
SELECT cohort_start, first_order_late, count(*) AS buyers, count(*) FILTER (returned) AS returning_buyers,
       avg(returned::INT) AS return_rate
FROM followed
GROUP BY ALL
