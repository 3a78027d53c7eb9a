SELECT * EXCLUDE (update_id, received_at),
       count(DISTINCT update_id) OVER (PARTITION BY shipment_id) AS versions
FROM (FROM shipments UNION ALL BY NAME FROM shipment_updates)
QUALIFY 1 = row_number() OVER (
    PARTITION BY shipment_id ORDER BY updated_at DESC NULLS LAST, update_id DESC
)
