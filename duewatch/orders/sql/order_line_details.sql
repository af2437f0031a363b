SELECT i.*, s.seller_state, s.seller_zip_code_prefix,
       coalesce(t.product_category_name_english, p.product_category_name, 'unknown')
           AS product_category_name_english
FROM order_items i
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
