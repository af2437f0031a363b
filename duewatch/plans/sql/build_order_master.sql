-- uses: order_master
SELECT * FROM order_master
