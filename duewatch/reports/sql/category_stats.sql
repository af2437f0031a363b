-- uses: order_master
SELECT product_category_name_english, avg(entrego_tarde) AS late_rate, count(*) AS orders,
       avg(review_score) AS avg_review_score
FROM order_master
GROUP BY ALL
