WITH firsts AS (
    SELECT DISTINCT ON (customer_id) customer_id, order_id, created_at AS first_at, delivery_status
    FROM market_orders JOIN shipments USING (order_id)
    WHERE status = 'Delivered'
      AND delivery_status IN ('OnTime', 'Late_1_2d', 'Late_3_5d', 'Late_5p')
    ORDER BY customer_id, created_at, order_id, shipment_id
), followed AS (
    SELECT *, (SELECT min(created_at) FROM market_orders later
               WHERE later.customer_id = firsts.customer_id AND created_at > first_at) AS next_at
    FROM firsts
)
SELECT *, if(delivery_status = 'OnTime', 'OnTime', 'Delayed') AS first_order_delay_status,
       coalesce(next_at <= first_at + INTERVAL 90 DAY, false)::INT AS repeats
FROM followed
