SELECT customer_id, (count(*) FILTER (status = 'Delivered') >= 2)::INT AS is_repeat_customer
FROM market_orders
GROUP BY ALL
