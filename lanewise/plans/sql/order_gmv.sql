WITH lines AS (SELECT *, quantity * unit_price AS amount FROM order_items)
SELECT order_id, sum(amount)::DECIMAL(33, 2) AS gmv,
       sum(amount * platform_fee_pct) AS platform_revenue, count(*) AS line_items
FROM lines
GROUP BY ALL
