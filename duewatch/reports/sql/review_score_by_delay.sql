-- uses: order_master, order_review_profile
SELECT product_category_name_english,
       CASE WHEN dias_retraso >= 8 THEN 'late_8_plus'
            WHEN dias_retraso >= 4 THEN 'late_4_7'
            WHEN dias_retraso >= 1 THEN 'late_1_3'
            WHEN dias_retraso < 1 THEN 'on_time'
            ELSE 'unresolved' END AS delay_band,
       count(*) AS orders,
       count(given.review_score) AS reviewed_orders,
       avg(given.review_score) AS avg_review_score,
       avg((given.review_score <= 2)::INT) AS bad_review_rate
FROM order_master m
LEFT JOIN order_review_profile given ON given.order_id = m.order_id AND NOT given.score_imputed
GROUP BY ALL
