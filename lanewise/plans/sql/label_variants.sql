WITH labels(table_name, column_name, variant) AS (
    SELECT 'customers', 'city', city FROM customers
    UNION ALL SELECT 'customers', 'segment', segment FROM customers
    UNION ALL SELECT 'sellers', 'city', city FROM sellers
    UNION ALL SELECT 'products', 'category', category FROM products
    UNION ALL SELECT 'market_orders', 'status', status FROM market_orders
    UNION ALL SELECT 'shipments', 'carrier', carrier FROM shipments
    UNION ALL SELECT 'shipments', 'ship_to_city', ship_to_city FROM shipments
    UNION ALL SELECT 'shipments', 'delivery_status', delivery_status FROM shipments
), counted AS (
    SELECT *, count(*) AS n FROM labels GROUP BY ALL
)
SELECT *, first(variant) OVER (
    PARTITION BY table_name, column_name, lower(trim(variant, ' ')) ORDER BY n DESC, variant
) AS usual
FROM counted
QUALIFY variant != usual
