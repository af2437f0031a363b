-- uses: order_master
WITH stages AS (
    SELECT coalesce(seller_state, 'unknown') AS seller_state, entrego_tarde, stage,
           (epoch(finish) - epoch(start)) / 3600 AS length
    FROM order_master, LATERAL (VALUES
        ('approval', order_purchase_timestamp, order_approved_at),
        ('handling', order_approved_at, order_delivered_carrier_date),
        ('transit', order_delivered_carrier_date, order_delivered_customer_date)
    ) AS ends (stage, start, finish)
)
SELECT seller_state, entrego_tarde, stage, count(*) AS orders, avg(length) AS mean_hours,
       quantile_cont(length, 0.5) AS median_hours, quantile_cont(length, 0.9) AS p90_hours
FROM stages
WHERE length >= 0
GROUP BY ALL
