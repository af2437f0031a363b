-- uses: order_master
WITH observed AS (
    SELECT order_id, customer_id, seller_state, customer_state, order_purchase_timestamp::DATE AS bought,
           order_estimated_delivery_date::DATE AS promised_date, order_delivered_customer_date IS NOT NULL AS arrived,
           (coalesce(order_delivered_customer_date, (SELECT max(order_purchase_timestamp) FROM order_master))::DATE
            - order_purchase_timestamp::DATE)::INT AS days
    FROM order_master
    WHERE order_delivered_customer_date >= order_purchase_timestamp
       OR order_delivered_customer_date IS NULL AND order_status IN ('created', 'approved', 'shipped')
          AND order_purchase_timestamp IS NOT NULL
), compared AS (
    SELECT w.order_id, basis, p.days, count(*) AS orders, count(*) FILTER (p.arrived) AS arrivals
    FROM observed w
    JOIN observed p ON p.days > w.days
    JOIN (VALUES ('route'), ('all_routes')) AS bases(basis)
      ON basis = 'all_routes' OR p.seller_state = w.seller_state AND p.customer_state = w.customer_state
    WHERE NOT w.arrived
    GROUP BY ALL
), at_risk AS (
    SELECT *, sum(orders) OVER (PARTITION BY order_id, basis ORDER BY days DESC) AS waiting FROM compared
), survival AS (
    SELECT *, product(1 - arrivals / waiting) OVER (PARTITION BY order_id, basis ORDER BY days) AS share_left
    FROM at_risk
), chosen AS (
    SELECT order_id, basis, max(waiting)::BIGINT AS comparable_orders,
           min(days) FILTER (round(share_left, 10) <= 0.1) AS expected_days
    FROM survival
    GROUP BY order_id, basis
    HAVING comparable_orders >= 30
    QUALIFY basis = max(basis) OVER (PARTITION BY order_id)
)
SELECT order_id, customer_id, days AS days_under_way, coalesce(basis, 'none') AS basis, comparable_orders,
       promised_date, bought + expected_days AS expected_by, coalesce(expected_by > promised_date, true) AS notify
FROM observed LEFT JOIN chosen USING (order_id)
WHERE NOT arrived
