-- uses: request_fields, feature_baselines, route_distances
WITH sent AS (
    SELECT request_id, map(list(feature), list(text)) AS texts, map(list(feature), list(number)) AS numbers
    FROM request_fields
    GROUP BY request_id
    HAVING NOT bool_or(fails)
)
SELECT request_id,
       texts['seller_state'] AS seller_state,
       texts['customer_state'] AS customer_state,
       texts['product_category_name_english'] AS product_category_name_english,
       coalesce(texts['payment_type'], b.payment_type) AS payment_type,
       coalesce(numbers['distancia_aprox'], r.distancia_aprox, b.distancia_aprox) AS distancia_aprox,
       coalesce(numbers['total_price'], b.total_price) AS total_price,
       coalesce(numbers['avg_price'], b.avg_price) AS avg_price,
       coalesce(numbers['total_freight'], b.total_freight) AS total_freight,
       coalesce(numbers['avg_freight'], b.avg_freight) AS avg_freight,
       coalesce(numbers['item_count'], b.item_count) AS item_count,
       coalesce(numbers['payment_installments'], b.payment_installments) AS payment_installments,
       coalesce(numbers['payment_value'], b.payment_value) AS payment_value,
       coalesce(numbers['payment_count'], b.payment_count) AS payment_count,
       coalesce(numbers['approval_time_hours'], b.approval_time_hours) AS approval_time_hours,
       coalesce(numbers['purchase_month'], b.purchase_month) AS purchase_month,
       coalesce(numbers['purchase_dayofweek'], b.purchase_dayofweek) AS purchase_dayofweek,
       CASE WHEN numbers['distancia_aprox'] IS NOT NULL THEN 'given'
            WHEN r.distancia_aprox IS NOT NULL THEN 'route'
            ELSE 'baseline' END AS distance_source
FROM sent
LEFT JOIN route_distances r ON r.seller_state = texts['seller_state'] AND r.customer_state = texts['customer_state'],
feature_baselines b
