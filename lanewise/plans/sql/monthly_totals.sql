SELECT strftime(created_at, '%Y-%m-01') AS month, city, category, count(*) AS line_items,
       sum(quantity * unit_price)::DECIMAL(33, 2) AS gmv,
       sum(quantity * unit_price * platform_fee_pct) AS platform_revenue
FROM order_items
JOIN products USING (product_id)
JOIN market_orders USING (order_id)
JOIN customers USING (customer_id)
GROUP BY ALL
