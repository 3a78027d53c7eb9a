WITH progress AS (
    SELECT order_id, promised_delivery_date, min(delivered_at) AS delivered_at,
           count(shipment_id) AS sent, (SELECT max(created_at)::DATE FROM market_orders) AS today
    FROM market_orders LEFT JOIN shipments USING (order_id)
    WHERE status != 'Cancelled'
    GROUP BY order_id, promised_delivery_date
)
SELECT order_id, promised_delivery_date, delivered_at,
       CASE WHEN delivered_at IS NOT NULL THEN 'delivered_late'
            WHEN sent > 0 THEN 'undelivered' ELSE 'unshipped' END AS state,
       (coalesce(delivered_at::DATE, today) - promised_delivery_date)::INT AS days_overdue
FROM progress
WHERE promised_delivery_date < today AND days_overdue > 0
