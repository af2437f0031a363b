-- uses: feature_baselines, route_distances
WITH filled AS (
    SELECT quote_id,
           coalesce(q.seller_state, b.seller_state) AS seller_state,
           coalesce(q.customer_state, b.customer_state) AS customer_state,
           coalesce(q.product_category_name_english, b.product_category_name_english) AS category,
           coalesce(q.payment_type, b.payment_type) AS payment_type,
           if(isfinite(q.distancia_aprox), q.distancia_aprox, NULL) AS distance,
           if(isfinite(q.total_price), q.total_price, b.total_price) AS price,
           if(isfinite(q.total_freight), q.total_freight, b.total_freight) AS freight,
           if(isfinite(q.payment_installments), q.payment_installments, b.payment_installments) AS instalments,
           b AS typical
    FROM risk_quotes q, feature_baselines b
)
SELECT quote_id, seller_state, customer_state, category AS product_category_name_english, payment_type,
       coalesce(distance, r.distancia_aprox, typical.distancia_aprox) AS distancia_aprox,
       price AS total_price, price AS avg_price, freight AS total_freight, freight AS avg_freight,
       typical.item_count AS item_count, if(instalments < 0, 0, instalments) AS payment_installments,
       price + freight AS payment_value, typical.payment_count AS payment_count,
       typical.approval_time_hours AS approval_time_hours, typical.purchase_month AS purchase_month,
       typical.purchase_dayofweek AS purchase_dayofweek
FROM filled LEFT JOIN route_distances r USING (seller_state, customer_state)
