WITH keys (name, kind, key) AS (
              SELECT 'market_orders', 'order', order_id FROM market_orders
    UNION ALL SELECT 'order_items', 'order', order_id FROM order_items
    UNION ALL SELECT 'order_payments', 'order', order_id FROM order_payments
    UNION ALL SELECT 'order_reviews', 'order', order_id FROM order_reviews
    UNION ALL SELECT 'market_orders', 'customer', customer_id FROM market_orders
    UNION ALL SELECT 'customers', 'customer', customer_id FROM customers
    UNION ALL SELECT 'order_items', 'product', product_id FROM order_items
    UNION ALL SELECT 'products', 'product', product_id FROM products
    UNION ALL SELECT 'order_items', 'seller', seller_id FROM order_items
    UNION ALL SELECT 'sellers', 'seller', seller_id FROM sellers
    UNION ALL SELECT 'products', 'category', product_category_name FROM products
    UNION ALL SELECT 'category_translation', 'category', product_category_name FROM category_translation
    UNION ALL SELECT 'customers', 'prefix', customer_zip_code_prefix::VARCHAR FROM customers
    UNION ALL SELECT 'sellers', 'prefix', seller_zip_code_prefix::VARCHAR FROM sellers
    UNION ALL SELECT 'geolocation', 'prefix', geolocation_zip_code_prefix::VARCHAR FROM geolocation
), counts AS (
    SELECT name, kind, key, count(*) AS n FROM keys GROUP BY ALL
), links (from_table, to_table, kind) AS (
    VALUES ('market_orders', 'order_items', 'order'), ('order_items', 'market_orders', 'order'),
           ('market_orders', 'order_payments', 'order'), ('order_payments', 'market_orders', 'order'),
           ('market_orders', 'order_reviews', 'order'), ('order_reviews', 'market_orders', 'order'),
           ('market_orders', 'customers', 'customer'),
           ('order_items', 'products', 'product'), ('order_items', 'sellers', 'seller'),
           ('products', 'category_translation', 'category'),
           ('customers', 'geolocation', 'prefix'), ('sellers', 'geolocation', 'prefix')
)
SELECT from_table, to_table,
       count(origin.name) AS from_rows,
       count(origin.name) - count(origin.key) AS null_keys,
       count(origin.key) FILTER (target.n IS NULL) AS unmatched_rows,
       count(DISTINCT origin.key) FILTER (target.n IS NULL) AS unmatched_keys,
       coalesce(max(target.n), 0) AS max_matches
FROM links
LEFT JOIN keys origin ON origin.name = from_table AND origin.kind = links.kind
LEFT JOIN counts target ON target.name = to_table AND target.kind = links.kind AND target.key = origin.key
GROUP BY ALL
