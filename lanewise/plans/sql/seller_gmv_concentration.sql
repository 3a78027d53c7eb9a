WITH totals AS (
    SELECT seller_id, seller_name, count(DISTINCT order_id) AS orders,
           sum(coalesce(quantity * unit_price, 0))::DECIMAL(33, 2) AS gmv,
           sum(coalesce(quantity * unit_price * platform_fee_pct, 0)) AS platform_revenue
    FROM order_items LEFT JOIN sellers USING (seller_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS rank,
       sum(gmv) OVER ranking / nullif(sum(gmv) OVER (), 0) AS cumulative_share
FROM totals
WINDOW ranking AS (ORDER BY gmv DESC, seller_id)
