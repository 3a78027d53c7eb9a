-- uses: order_gmv
WITH totals AS (SELECT sum(gmv) AS value, sum(platform_revenue) AS fee FROM order_gmv)
SELECT value::DECIMAL(33, 2) AS gmv, round(fee, 2)::DECIMAL(33, 2) AS platform_fee,
       round((100 * fee / nullif(value, 0))::DECIMAL(38, 12), 1)::DOUBLE AS take_rate_pct
FROM totals
