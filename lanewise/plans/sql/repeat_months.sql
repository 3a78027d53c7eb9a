SELECT customer_id, strftime(created_at, '%Y-%m-01') AS repeat_month
FROM market_orders
WHERE status = 'Delivered'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at) = 2
