-- uses: order_gmv
WITH active AS (
    SELECT customer_id, date_trunc('month', created_at) AS start, sum(coalesce(gmv, 0)) AS spend
    FROM market_orders LEFT JOIN order_gmv USING (order_id)
    GROUP BY ALL
), carried AS (
    SELECT customer_id, start + INTERVAL 1 MONTH AS start, spend AS spend_before FROM active
), movements AS (
    SELECT start, coalesce(spend, spend_before) AS amount,
           CASE WHEN spend IS NULL THEN 'lapsed'
                WHEN spend_before IS NOT NULL THEN 'retained'
                WHEN start = min(start) OVER (PARTITION BY customer_id) THEN 'new'
                ELSE 'reactivated' END AS movement
    FROM active FULL JOIN carried USING (customer_id, start)
)
SELECT strftime(start, '%Y-%m-01') AS month, movement, count(*) AS customers,
       sum(amount)::DECIMAL(33, 2) AS gmv
FROM movements
WHERE start <= (SELECT max(created_at) FROM market_orders)
GROUP BY ALL
