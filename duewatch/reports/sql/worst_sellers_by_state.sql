-- uses: order_master
WITH late AS (
    SELECT order_id, customer_state, count(*) OVER (PARTITION BY customer_state) AS late_in_state
    FROM order_master
    WHERE entrego_tarde = 1 AND customer_state IS NOT NULL
), involved AS (
    SELECT customer_state, seller_id, count(DISTINCT order_id) AS late_orders,
           count(DISTINCT order_id) / max(late_in_state) AS share_of_state
    FROM late JOIN order_items USING (order_id)
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY customer_state ORDER BY late_orders DESC, seller_id)::INT AS rank
FROM involved
QUALIFY rank <= 5
