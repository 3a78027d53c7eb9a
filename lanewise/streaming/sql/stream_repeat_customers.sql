WITH histories AS (
    SELECT customer_id, list({id: order_id, placed: created_at} ORDER BY created_at, order_id) AS h
    FROM market_orders
    WHERE status = 'Delivered'
    GROUP BY ALL
)
SELECT customer_id, len(h) AS delivered_orders,
       h[1].id AS first_order_id, h[1].placed AS first_order_at,
       h[2].id AS repeat_order_id, h[2].placed AS repeat_since,
       (len(h) >= 2)::INT AS is_repeat_customer
FROM histories
