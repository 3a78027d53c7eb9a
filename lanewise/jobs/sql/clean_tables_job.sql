WITH kept_orders AS (
    SELECT order_id FROM market_orders SEMI JOIN customers USING (customer_id)
), reasons(table_name, record_id, action) AS (
    SELECT 'market_orders', order_id, 'orphan'
    FROM market_orders ANTI JOIN kept_orders USING (order_id)
    UNION ALL
    SELECT 'order_items', order_item_id,
           if(order_id IN (FROM kept_orders) AND product_id IN (SELECT product_id FROM products),
              'repeat', 'orphan')
    FROM order_items
    UNION ALL
    SELECT 'shipments', shipment_id,
           CASE WHEN order_id NOT IN (FROM kept_orders) THEN 'orphan'
                WHEN shipment_id < max(shipment_id) OVER (PARTITION BY order_id) THEN 'superseded'
                ELSE 'repeat' END
    FROM shipments
), labels(table_name, record_id, column_name, pool, label) AS (
    SELECT 'customers', customer_id, 'city', 'city', city FROM customers
    UNION ALL SELECT 'customers', customer_id, 'segment', 'segment', segment FROM customers
    UNION ALL SELECT 'sellers', seller_id, 'city', 'city', city FROM sellers
    UNION ALL SELECT 'products', product_id, 'category', 'category', category FROM products
    UNION ALL SELECT 'market_orders', order_id, 'status', 'status', status FROM market_orders
    UNION ALL SELECT 'shipments', shipment_id, 'carrier', 'carrier', carrier FROM shipments
    UNION ALL SELECT 'shipments', shipment_id, 'ship_to_city', 'city', ship_to_city FROM shipments
    UNION ALL
    SELECT 'shipments', shipment_id, 'delivery_status', 'grade', delivery_status FROM shipments
), spellings AS (
    SELECT pool, label, first(label) OVER (
        PARTITION BY pool, lower(trim(label, ' ')) ORDER BY count(*) DESC, label
    ) AS usual
    FROM labels GROUP BY pool, label
)
SELECT table_name, record_id, action, count(*) - (action = 'repeat')::INT AS removed_rows,
       NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM reasons GROUP BY table_name, record_id, action HAVING removed_rows > 0
UNION ALL
SELECT DISTINCT table_name, record_id, 'relabel_' || column_name, 0, label, usual
FROM labels JOIN spellings USING (pool, label)
ANTI JOIN (FROM reasons WHERE action != 'repeat') USING (table_name, record_id)
WHERE label != usual
