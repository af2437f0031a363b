-- uses: order_delay_labels
SELECT o.order_id, column_name,
       CASE WHEN raw_value IS NOT NULL AND parsed IS NULL THEN 'unreadable'
            WHEN raw_value IS NULL AND (required OR o.order_status = 'delivered') THEN 'missing'
            WHEN parsed < not_before THEN 'out_of_order' END AS problem,
       raw_value
FROM market_orders o JOIN order_delay_labels t USING (order_id), LATERAL (VALUES
    ('order_purchase_timestamp', true, o.order_purchase_timestamp, t.order_purchase_timestamp, NULL),
    ('order_approved_at', false, o.order_approved_at, t.order_approved_at, t.order_purchase_timestamp),
    ('order_delivered_carrier_date', false, o.order_delivered_carrier_date, t.order_delivered_carrier_date,
     greatest(t.order_purchase_timestamp, t.order_approved_at)),
    ('order_delivered_customer_date', false, o.order_delivered_customer_date, t.order_delivered_customer_date,
     greatest(t.order_purchase_timestamp, t.order_approved_at, t.order_delivered_carrier_date)),
    ('order_estimated_delivery_date', true, o.order_estimated_delivery_date, t.order_estimated_delivery_date,
     t.order_purchase_timestamp)
) AS dates (column_name, required, raw_value, parsed, not_before)
WHERE problem IS NOT NULL
