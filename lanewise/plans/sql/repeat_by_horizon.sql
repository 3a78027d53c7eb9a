-- uses: first_orders
WITH horizons AS (SELECT *, unnest([30, 60, 90, 180, 365]) AS horizon_days FROM first_orders)
SELECT horizon_days, first_order_delay_status, count(*) AS customers,
       count(*) FILTER (next_at <= first_at + to_days(horizon_days)) AS repeated_customers,
       repeated_customers / count(*) AS repeat_rate
FROM horizons
WHERE first_at + to_days(horizon_days) <= (SELECT max(created_at) FROM market_orders)
GROUP BY horizon_days, first_order_delay_status
