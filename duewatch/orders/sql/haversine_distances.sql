-- uses: order_distances
SELECT order_id, distancia_aprox,
       CASE WHEN seller_lat BETWEEN -90 AND 90 AND customer_lat BETWEEN -90 AND 90
             AND seller_lng BETWEEN -180 AND 180 AND customer_lng BETWEEN -180 AND 180
       THEN 2 * 6371 * asin(least(1, sqrt(
           sin(radians(customer_lat - seller_lat) / 2) ** 2
           + cos(radians(seller_lat)) * cos(radians(customer_lat))
             * sin(radians(customer_lng - seller_lng) / 2) ** 2)))
       END AS distance_km
FROM order_distances
