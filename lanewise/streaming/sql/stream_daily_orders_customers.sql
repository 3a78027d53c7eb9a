WITH daily AS (
    SELECT created_at::DATE AS order_date, count(*) AS number_of_orders,
           count(*) FILTER (status = 'Cancelled') AS cancelled_orders,
           count(DISTINCT customer_id) AS unique_active_customers
    FROM market_orders
    GROUP BY ALL
)
SELECT *, (SELECT count(DISTINCT customer_id) FROM market_orders
           WHERE date_trunc('month', created_at) = date_trunc('month', order_date)
             AND created_at::DATE <= order_date) AS month_to_date_customers
FROM daily
