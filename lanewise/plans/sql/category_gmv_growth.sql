WITH monthly AS (
    SELECT coalesce(category, 'Unknown') AS category, date_trunc('month', created_at) AS start,
           sum(coalesce(quantity * unit_price, 0))::DECIMAL(33, 2) AS gmv
    FROM order_items JOIN market_orders USING (order_id) LEFT JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT m.category, strftime(m.start, '%Y-%m-01') AS month, m.gmv,
       m.gmv / nullif(sum(m.gmv) OVER (PARTITION BY m.start), 0) AS share,
       m.gmv / nullif(p.gmv, 0) AS vs_previous_month, m.gmv / nullif(y.gmv, 0) AS vs_previous_year
FROM monthly m
LEFT JOIN monthly p ON p.category = m.category AND p.start = m.start - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.category = m.category AND y.start = m.start - INTERVAL 12 MONTH
