-- uses: order_mart
SELECT * FROM order_mart
