-- uses: order_master
WITH earlier AS (
    SELECT o.order_id, o.seller_id, past.entrego_tarde AS late,
           past.order_delivered_customer_date >= o.order_purchase_timestamp - INTERVAL 90 DAY AS recent
    FROM order_master o
    LEFT JOIN order_master past ON past.seller_id = o.seller_id AND past.order_id <> o.order_id
                               AND past.order_delivered_customer_date < o.order_purchase_timestamp
    WHERE o.seller_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
)
SELECT order_id, seller_id, count(late) AS prior_deliveries, count(*) FILTER (late = 1) AS prior_late,
       avg(late) AS prior_late_rate, count(*) FILTER (recent) AS recent_deliveries,
       count(*) FILTER (recent AND late = 1) AS recent_late
FROM earlier
GROUP BY ALL
