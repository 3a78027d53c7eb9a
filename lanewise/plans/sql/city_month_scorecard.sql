-- uses: repeat_months
WITH lines AS (
    SELECT *, strftime(created_at, '%Y-%m-01') AS month
    FROM market_orders
    JOIN customers USING (customer_id)
    LEFT JOIN order_items USING (order_id)
    LEFT JOIN repeat_months USING (customer_id)
)
SELECT month, city, round(sum(quantity * unit_price))::BIGINT AS gmv,
       count(DISTINCT order_id) AS number_of_orders,
       count(DISTINCT customer_id) AS unique_customers,
       round((count(DISTINCT customer_id) FILTER (repeat_month <= month)
              / unique_customers)::DECIMAL(38, 12), 4)::DOUBLE AS repeat_purchase_rate
FROM lines
GROUP BY month, city
