SELECT order_id, category
FROM order_items JOIN products USING (product_id)
WHERE category IS NOT NULL
GROUP BY order_id, category
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY sum(coalesce(quantity * unit_price, 0)) DESC, category
)
