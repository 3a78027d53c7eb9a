-- uses: order_gmv, order_main_category, newest_shipments, repeat_customer_flag
SELECT order_id, created_at, strftime(created_at, '%Y-%m-01') AS month, customer_id,
       coalesce(city, 'Unknown') AS city, coalesce(category, 'Unknown') AS category,
       coalesce(carrier, 'Unshipped') AS carrier, coalesce(gmv, 0)::DECIMAL(33, 2) AS gmv,
       (status = 'Delivered')::INT AS is_delivered, (delivered_at IS NOT NULL)::INT AS has_outcome,
       if(delivered_at IS NULL, 0, late) AS is_delayed, is_repeat_customer
FROM market_orders
JOIN customers USING (customer_id)
JOIN repeat_customer_flag USING (customer_id)
LEFT JOIN order_gmv USING (order_id)
LEFT JOIN order_main_category USING (order_id)
LEFT JOIN newest_shipments USING (order_id)
