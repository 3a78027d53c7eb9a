WITH declared AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('customers', ['customer_id', 'city', 'segment']),
        ('sellers', ['seller_id', 'seller_name', 'city']),
        ('products', ['product_id', 'title', 'category']),
        ('market_orders', ['order_id', 'customer_id', 'created_at', 'status',
            'promised_delivery_date', 'is_fast_delivery_eligible']),
        ('order_items', ['order_item_id', 'order_id', 'product_id', 'seller_id', 'quantity',
            'unit_price', 'platform_fee_pct']),
        ('shipments', ['shipment_id', 'order_id', 'carrier', 'ship_to_city', 'delivered_at',
            'delivery_status'])
    ) AS layout(table_name, names)
), cells AS (
    SELECT 'customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sellers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sellers)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'market_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM market_orders)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shipments' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shipments)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
       row_count - count(text) AS null_count, count(DISTINCT text) AS distinct_count,
       CASE WHEN column_name IN ('city', 'segment', 'seller_name', 'title', 'category', 'status',
                                 'carrier', 'ship_to_city', 'delivery_status')
            THEN count(DISTINCT lower(trim(text, ' '))) END AS folded_count
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
