WITH parsed AS (
    SELECT order_id, customer_id, order_status,
           try_cast(regexp_extract(
               COLUMNS('^order_.*_(timestamp|at|date)$'),
               '^([1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$'
           ) AS TIMESTAMP)
    FROM market_orders
), delayed AS (
    SELECT *, floor((epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date)) / 86400)::INT
                  AS dias_retraso
    FROM parsed
)
SELECT *,
       CASE WHEN dias_retraso > 0 THEN 1 ELSE 0 END AS entrego_tarde,
       (epoch(order_approved_at) - epoch(order_purchase_timestamp)) / 3600 AS approval_time_hours,
       month(order_purchase_timestamp)::INT AS purchase_month,
       (isodow(order_purchase_timestamp) - 1)::INT AS purchase_dayofweek
FROM delayed
