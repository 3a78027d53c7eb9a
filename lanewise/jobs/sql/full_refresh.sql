-- uses: loaded_customers AS customers, loaded_products AS products
-- uses: loaded_orders AS market_orders, loaded_items AS order_items, loaded_shipments AS shipments
-- uses: order_mart
SELECT * FROM order_mart
