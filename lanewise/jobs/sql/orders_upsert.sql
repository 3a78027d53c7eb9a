SELECT * EXCLUDE (updated_at, update_id, received_at), updated_at, update_id
FROM (FROM market_orders UNION ALL BY NAME FROM order_updates)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC
)
