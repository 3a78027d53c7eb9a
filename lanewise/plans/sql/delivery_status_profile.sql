SELECT delivery_status, count(*) AS n, n - count(delivered_at) AS missing_delivered_date
FROM shipments
GROUP BY delivery_status
