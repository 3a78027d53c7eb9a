SELECT CASE sign(delivered_at::DATE - promised_delivery_date)
           WHEN -1 THEN 'before' WHEN 0 THEN 'on' WHEN 1 THEN 'after' ELSE 'unknown'
       END AS timing,
       count(*) AS n, count(*) FILTER (starts_with(delivery_status, 'Late')) AS bucket_late
FROM shipments JOIN market_orders USING (order_id)
WHERE delivered_at IS NOT NULL
GROUP BY ALL
