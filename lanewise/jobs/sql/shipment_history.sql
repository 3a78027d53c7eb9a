WITH versions AS (
    SELECT *, (order_id, carrier, ship_to_city, delivered_at, delivery_status) AS content
    FROM (FROM shipments UNION ALL BY NAME FROM shipment_updates)
    QUALIFY row_number() OVER (PARTITION BY shipment_id, updated_at ORDER BY update_id DESC) = 1
), changes AS (
    FROM versions
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY shipment_id ORDER BY updated_at NULLS FIRST)
)
SELECT shipment_id, (row_number() OVER oldest_first)::INT AS version,
       order_id, carrier, ship_to_city, delivered_at, delivery_status,
       updated_at AS valid_from, lead(updated_at) OVER oldest_first AS valid_to
FROM changes
WINDOW oldest_first AS (PARTITION BY shipment_id ORDER BY updated_at NULLS FIRST)
