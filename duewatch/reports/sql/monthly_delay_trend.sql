-- uses: order_master
WITH months AS (
    SELECT customer_state, date_trunc('month', order_purchase_timestamp)::DATE AS month_start,
           count(*) AS orders, sum(entrego_tarde)::BIGINT AS late_orders,
           count(*) - count(dias_retraso) AS unresolved_orders, avg(entrego_tarde) AS late_rate,
           avg(entrego_tarde) FILTER (dias_retraso IS NOT NULL) AS resolved_late_rate
    FROM order_master
    WHERE customer_state IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, last_month.late_rate AS previous_month_rate, last_year.late_rate AS previous_year_rate
FROM months m
LEFT JOIN months last_month
       ON last_month.customer_state = m.customer_state AND last_month.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months last_year
       ON last_year.customer_state = m.customer_state AND last_year.month_start = m.month_start - INTERVAL 1 YEAR
