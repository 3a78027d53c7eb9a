WITH activity AS (
    SELECT DISTINCT customer_id, date_trunc('month', created_at) AS month,
           date_trunc('month', min(created_at) OVER (PARTITION BY customer_id)) AS cohort
    FROM market_orders
), grid AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(0, datediff('month', cohort, (SELECT max(month) FROM activity))))
               AS age
    FROM activity
    GROUP BY cohort
)
SELECT strftime(g.cohort, '%Y-%m-01') AS cohort_month, age::INT AS months_since, cohort_size,
       count(customer_id) AS active_customers, active_customers / cohort_size AS retention_rate
FROM grid g LEFT JOIN activity a ON a.cohort = g.cohort AND datediff('month', a.cohort, month) = age
GROUP BY g.cohort, age, cohort_size
