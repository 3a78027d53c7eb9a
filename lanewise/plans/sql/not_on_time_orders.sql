SELECT order_id, delivered_at, created_at, city
FROM shipments JOIN market_orders USING (order_id) JOIN customers USING (customer_id)
WHERE delivery_status != 'OnTime'
