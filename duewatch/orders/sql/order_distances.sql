-- uses: order_item_profile, postal_centroids
SELECT o.order_id,
       home.geolocation_lat AS customer_lat, home.geolocation_lng AS customer_lng,
       shop.geolocation_lat AS seller_lat, shop.geolocation_lng AS seller_lng,
       sqrt((seller_lat - customer_lat) ** 2 + (seller_lng - customer_lng) ** 2) AS distancia_aprox
FROM market_orders o
JOIN order_item_profile i ON i.order_id = o.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN postal_centroids home ON home.geolocation_zip_code_prefix = c.customer_zip_code_prefix
LEFT JOIN postal_centroids shop ON shop.geolocation_zip_code_prefix = i.seller_zip_code_prefix
