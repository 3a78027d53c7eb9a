SELECT *, coalesce(starts_with(delivery_status, 'Late'), false)::INT AS late
FROM shipments
WHERE delivered_at IS NOT NULL
