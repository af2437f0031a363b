-- uses: category_stats
SELECT product_category_name_english,
       round_even(s.late_rate * 10000, 0) / 10000 AS late_rate,
       orders,
       round_even(s.avg_review_score * 100, 0) / 100 AS avg_review_score,
       row_number() OVER (ORDER BY s.late_rate DESC, product_category_name_english)::INT AS rank
FROM category_stats s
WHERE s.orders >= 30
QUALIFY rank <= 10
