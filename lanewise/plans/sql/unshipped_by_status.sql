SELECT status, count(*) AS n
FROM market_orders ANTI JOIN shipments USING (order_id)
GROUP BY ALL
