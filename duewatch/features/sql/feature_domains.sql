-- uses: order_master
SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value)::INT AS rank
FROM order_master
UNPIVOT (value FOR feature IN (seller_state, customer_state, product_category_name_english, payment_type))
GROUP BY feature, value
