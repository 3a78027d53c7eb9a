SELECT shipments_per_order, count(DISTINCT order_id) AS num_orders
FROM (SELECT order_id, count(*) OVER (PARTITION BY order_id) AS shipments_per_order FROM shipments)
GROUP BY ALL
