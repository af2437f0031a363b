-- uses: market_orders, order_master
SELECT * FROM order_master
