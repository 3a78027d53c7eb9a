SELECT status, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_items.order_id) AS orders_with_lines,
       sum(quantity * unit_price)::DECIMAL(33, 2) AS gmv,
       sum(quantity * unit_price * platform_fee_pct) AS platform_revenue
FROM market_orders LEFT JOIN order_items USING (order_id)
GROUP BY ALL
