WITH states AS (
    SELECT * RENAME (updated_at AS valid_from) FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY update_id DESC) = 1
    UNION ALL BY NAME
    SELECT * FROM market_orders
), described AS (
    SELECT *, to_json([customer_id, order_status, order_purchase_timestamp, order_approved_at,
                       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date]) AS state
    FROM states
), changes AS (
    SELECT * FROM described
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
)
SELECT order_id, (row_number() OVER in_time)::INT AS version, customer_id, order_status, order_purchase_timestamp,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       update_id, valid_from, lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
