-- uses: category_stats
SELECT product_category_name_english, avg_review_score, late_rate, orders,
       row_number() OVER (ORDER BY round(avg_review_score, 12), product_category_name_english)::INT AS rank
FROM category_stats s
WHERE s.orders >= 30
QUALIFY rank <= 15
