-- uses: deliveries
WITH timed AS (
    SELECT carrier, late, (promised_delivery_date - created_at::DATE)::INT AS promise_days,
           (delivered_at::DATE - created_at::DATE)::INT AS taken
    FROM deliveries JOIN market_orders USING (order_id)
    WHERE promised_delivery_date IS NOT NULL
)
SELECT carrier, promise_days, count(*) AS delivered_orders, sum(late)::BIGINT AS late_by_status,
       count(*) FILTER (taken > promise_days) AS late_by_date,
       list(taken ORDER BY taken)[(count(*) + 1) // 2] AS median_days,
       list(taken ORDER BY taken)[(9 * count(*) + 9) // 10] AS p90_days
FROM timed
GROUP BY ALL
