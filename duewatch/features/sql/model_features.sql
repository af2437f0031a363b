-- uses: order_master
SELECT order_id,
       coalesce(seller_state, 'unknown') AS seller_state,
       coalesce(customer_state, 'unknown') AS customer_state,
       coalesce(product_category_name_english, 'unknown') AS product_category_name_english,
       coalesce(payment_type, 'unknown') AS payment_type,
       coalesce(distancia_aprox, median(distancia_aprox) OVER ())::DOUBLE AS distancia_aprox,
       coalesce(total_price, median(total_price) OVER ())::DOUBLE AS total_price,
       coalesce(avg_price, median(avg_price) OVER ())::DOUBLE AS avg_price,
       coalesce(total_freight, median(total_freight) OVER ())::DOUBLE AS total_freight,
       coalesce(avg_freight, median(avg_freight) OVER ())::DOUBLE AS avg_freight,
       coalesce(item_count, median(item_count) OVER ())::DOUBLE AS item_count,
       coalesce(payment_installments, median(payment_installments) OVER ())::DOUBLE AS payment_installments,
       coalesce(payment_value, median(payment_value) OVER ())::DOUBLE AS payment_value,
       coalesce(payment_count, median(payment_count) OVER ())::DOUBLE AS payment_count,
       coalesce(approval_time_hours, median(approval_time_hours) OVER ())::DOUBLE AS approval_time_hours,
       coalesce(purchase_month, median(purchase_month) OVER ())::DOUBLE AS purchase_month,
       coalesce(purchase_dayofweek, median(purchase_dayofweek) OVER ())::DOUBLE AS purchase_dayofweek,
       entrego_tarde
FROM order_master
