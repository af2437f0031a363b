-- uses: category_stats
SELECT product_category_name_english, late_rate AS entrego_tarde,
       row_number() OVER (ORDER BY late_rate DESC, product_category_name_english)::INT AS rank
FROM category_stats
