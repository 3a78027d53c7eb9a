SELECT *, coalesce(starts_with(delivery_status, 'Late'), false)::INT AS late
FROM shipments
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY shipment_id DESC) = 1
