-- uses: order_master
SELECT count(*) AS orders,
       count(*) FILTER (entrego_tarde = 1) AS late_count,
       count(*) FILTER (entrego_tarde = 0) AS on_time_count,
       avg(entrego_tarde) AS late_rate,
       1 - avg(entrego_tarde) AS on_time_rate
FROM order_master
