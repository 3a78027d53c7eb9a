-- uses: newest_shipments
SELECT o.order_id, o.customer_id, delivered_at, late AS is_delayed,
       later.order_id AS next_order_id,
       (later.created_at::DATE - delivered_at::DATE)::INT AS days_to_next
FROM market_orders o
JOIN newest_shipments USING (order_id)
LEFT JOIN market_orders later ON later.customer_id = o.customer_id
                             AND later.order_id != o.order_id AND later.created_at > delivered_at
WHERE delivered_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY later.created_at, later.order_id) = 1
