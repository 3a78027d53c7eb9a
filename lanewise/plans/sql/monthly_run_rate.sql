-- uses: order_gmv
WITH monthly AS (
    SELECT strftime(created_at, '%Y-%m-01') AS month, count(*)::DECIMAL(38, 2) AS orders,
           count(DISTINCT customer_id)::DECIMAL(38, 2) AS active_customers,
           sum(coalesce(gmv, 0)) AS gmv
    FROM market_orders LEFT JOIN order_gmv USING (order_id)
    GROUP BY ALL
)
SELECT metric, count(*) AS months, min(figure)::DOUBLE AS min_value,
       round(sum(figure * 100)::HUGEINT / count(*)) / 100 AS mean_value,
       max(figure)::DOUBLE AS max_value
FROM monthly UNPIVOT (figure FOR metric IN (orders, active_customers, gmv))
GROUP BY ALL
