WITH children(link, id) AS (
    SELECT 'market_orders.customer_id', customer_id FROM market_orders
    UNION ALL SELECT 'order_items.order_id', order_id FROM order_items
    UNION ALL SELECT 'order_items.product_id', product_id FROM order_items
    UNION ALL SELECT 'order_items.seller_id', seller_id FROM order_items
    UNION ALL SELECT 'shipments.order_id', order_id FROM shipments
), parents(link, id) AS (
    SELECT 'market_orders.customer_id', customer_id FROM customers
    UNION ALL SELECT 'order_items.order_id', order_id FROM market_orders
    UNION ALL SELECT 'order_items.product_id', product_id FROM products
    UNION ALL SELECT 'order_items.seller_id', seller_id FROM sellers
    UNION ALL SELECT 'shipments.order_id', order_id FROM market_orders
), orphans AS (
    SELECT * FROM children ANTI JOIN parents USING (link, id)
), childless AS (
    SELECT * FROM parents ANTI JOIN children USING (link, id)
)
SELECT name AS link,
       (SELECT count(*) FROM children c WHERE c.link = name) AS child_rows,
       (SELECT count(*) FROM orphans o WHERE o.link = name) AS orphan_rows,
       (SELECT count(DISTINCT id) FROM orphans o WHERE o.link = name) AS orphan_keys,
       (SELECT count(*) FROM childless p WHERE p.link = name) AS childless_parents
FROM unnest(['market_orders.customer_id', 'order_items.order_id', 'order_items.product_id',
             'order_items.seller_id', 'shipments.order_id']) AS links(name)
