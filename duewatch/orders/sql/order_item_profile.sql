-- uses: order_line_details
SELECT order_id,
       count(order_item_id) OVER whole_order AS item_count,
       coalesce(sum(price) OVER whole_order, 0)::DOUBLE AS total_price,
       (sum(price) OVER whole_order)::DOUBLE / count(price) OVER whole_order AS avg_price,
       coalesce(sum(freight_value) OVER whole_order, 0)::DOUBLE AS total_freight,
       (sum(freight_value) OVER whole_order)::DOUBLE / count(freight_value) OVER whole_order AS avg_freight,
       seller_id, seller_state, seller_zip_code_prefix, product_category_name_english
FROM order_line_details
WINDOW whole_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY price DESC NULLS LAST, order_item_id NULLS LAST, seller_id NULLS LAST, product_id NULLS LAST
) = 1
