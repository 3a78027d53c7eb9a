-- uses: newest_shipments
WITH cells AS (
    SELECT carrier, ship_to_city, coalesce(category, 'Unknown') AS category,
           count(DISTINCT order_id) AS orders,
           count(DISTINCT order_id) FILTER (late = 1) AS delayed_orders,
           sum(coalesce(quantity * unit_price, 0))::DECIMAL(33, 2) AS gmv,
           sum(coalesce(quantity * unit_price, 0) * late)::DECIMAL(33, 2) AS delayed_gmv
    FROM order_items JOIN newest_shipments USING (order_id) LEFT JOIN products USING (product_id)
    WHERE delivered_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, delayed_gmv / nullif(sum(delayed_gmv) OVER (PARTITION BY category), 0)
              AS share_of_category_delayed
FROM cells
