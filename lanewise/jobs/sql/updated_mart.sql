-- uses: orders_upsert AS market_orders, stream_shipments_upsert AS shipments, order_mart
SELECT * FROM order_mart
