WITH totals AS (
    SELECT order_id,
           (SELECT sum(coalesce(price, 0) + coalesce(freight_value, 0))
            FROM order_items i WHERE i.order_id = o.order_id) AS cost,
           (SELECT sum(coalesce(payment_value, 0)) FROM order_payments p WHERE p.order_id = o.order_id) AS received
    FROM market_orders o
)
SELECT order_id, cost::DECIMAL(20, 2) AS billed, coalesce(received, 0)::DECIMAL(20, 2) AS paid,
       (paid - billed)::DECIMAL(20, 2) AS difference,
       CASE WHEN received IS NULL THEN 'unpaid' WHEN received > cost THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM totals
WHERE cost IS NOT NULL AND (received IS NULL OR abs(received - cost) > 0.01)
