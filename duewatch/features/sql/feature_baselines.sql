-- uses: model_features
SELECT
    (SELECT seller_state FROM model_features GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
        AS seller_state,
    (SELECT customer_state FROM model_features GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
        AS customer_state,
    (SELECT product_category_name_english FROM model_features GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
        AS product_category_name_english,
    (SELECT payment_type FROM model_features GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
        AS payment_type,
    median(distancia_aprox) AS distancia_aprox,
    median(total_price) AS total_price,
    median(avg_price) AS avg_price,
    median(total_freight) AS total_freight,
    median(avg_freight) AS avg_freight,
    median(item_count) AS item_count,
    median(payment_installments) AS payment_installments,
    median(payment_value) AS payment_value,
    median(payment_count) AS payment_count,
    median(approval_time_hours) AS approval_time_hours,
    median(purchase_month) AS purchase_month,
    median(purchase_dayofweek) AS purchase_dayofweek
FROM model_features
