-- uses: order_delay_labels
SELECT DISTINCT order_id, review_id, review_score, review_created_at,
       order_delivered_customer_date AS delivered_at, dias_retraso
FROM order_delay_labels JOIN order_reviews USING (order_id)
WHERE entrego_tarde = 1 AND review_score IN (1, 2)
  AND review_created_at BETWEEN delivered_at - INTERVAL 30 DAY AND delivered_at + INTERVAL 30 DAY
