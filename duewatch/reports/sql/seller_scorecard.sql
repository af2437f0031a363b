-- uses: order_master
SELECT seller_id, count(*) AS orders, sum(entrego_tarde)::BIGINT AS late_orders, avg(entrego_tarde) AS late_rate,
       sum(route_rate) AS expected_late, sum(entrego_tarde) / nullif(sum(route_rate), 0) AS late_ratio,
       avg(review_score) AS avg_review_score, median(handling) FILTER (handling >= 0) AS median_handling_hours
FROM (
    SELECT *, avg(entrego_tarde) OVER (PARTITION BY seller_state, customer_state) AS route_rate,
           (epoch(order_delivered_carrier_date) - epoch(order_approved_at)) / 3600 AS handling
    FROM order_master
)
WHERE seller_id IS NOT NULL
GROUP BY seller_id
