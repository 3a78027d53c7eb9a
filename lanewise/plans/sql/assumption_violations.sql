WITH sent AS (SELECT * FROM market_orders JOIN shipments USING (order_id))
SELECT order_id, 'several_shipments' AS rule FROM sent GROUP BY order_id HAVING count(*) > 1
UNION
SELECT order_id, 'unshipped_not_cancelled'
FROM market_orders ANTI JOIN shipments USING (order_id) WHERE status != 'Cancelled'
UNION
SELECT order_id, 'delivered_without_time'
FROM sent WHERE status = 'Delivered' GROUP BY order_id HAVING count(delivered_at) = 0
UNION
SELECT order_id, 'delivered_before_created' FROM sent WHERE delivered_at < created_at
UNION
SELECT order_id, 'status_against_dates' FROM sent
WHERE delivery_status = 'OnTime' AND delivered_at::DATE >= promised_delivery_date
   OR starts_with(delivery_status, 'Late') AND delivered_at::DATE < promised_delivery_date
UNION
SELECT order_id, 'promise_off_tier' FROM market_orders
WHERE is_fast_delivery_eligible = 1 AND promised_delivery_date - created_at::DATE != 2
   OR is_fast_delivery_eligible = 0 AND promised_delivery_date - created_at::DATE NOT IN (3, 4, 5)
