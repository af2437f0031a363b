-- uses: order_master
SELECT seller_state, customer_state, median(distancia_aprox) AS distancia_aprox
FROM order_master
WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL AND distancia_aprox IS NOT NULL
GROUP BY seller_state, customer_state
