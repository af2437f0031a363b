-- uses: order_delay_labels, order_item_profile, order_review_profile, order_payment_profile, order_distances
SELECT o.* EXCLUDE (purchase_month, purchase_dayofweek),
       c.* EXCLUDE (customer_id),
       i.* EXCLUDE (order_id),
       r.review_score, r.review_count,
       p.payment_installments, p.payment_value, p.payment_count,
       coalesce(p.payment_type, 'unknown') AS payment_type,
       d.* EXCLUDE (order_id),
       o.purchase_month, o.purchase_dayofweek
FROM order_delay_labels o
JOIN order_item_profile i ON i.order_id = o.order_id
JOIN order_review_profile r ON r.order_id = o.order_id
JOIN order_distances d ON d.order_id = o.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN order_payment_profile p ON p.order_id = o.order_id
