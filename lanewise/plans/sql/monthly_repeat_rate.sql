-- uses: repeat_months
WITH active AS (
    SELECT DISTINCT customer_id, strftime(created_at, '%Y-%m-01') AS month FROM market_orders
)
SELECT month, count(*) AS active_customers,
       count(*) FILTER (repeat_month <= month) AS repeat_customers,
       round((repeat_customers / active_customers)::DECIMAL(38, 12), 4)::DOUBLE
           AS repeat_purchase_rate
FROM active LEFT JOIN repeat_months USING (customer_id)
GROUP BY month
