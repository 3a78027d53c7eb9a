SELECT strftime(created_at, '%Y-%m-01') AS month, count(order_id) AS number_of_orders,
       count(DISTINCT customer_id) AS unique_active_customers
FROM market_orders
GROUP BY ALL
