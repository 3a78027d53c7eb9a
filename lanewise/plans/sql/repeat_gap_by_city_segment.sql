-- uses: first_orders
WITH sides AS (
    SELECT city, segment,
           count(*) FILTER (delivery_status = 'OnTime') AS ontime_customers,
           count(*) FILTER (delivery_status != 'OnTime') AS delayed_customers,
           avg(repeats) FILTER (delivery_status = 'OnTime') AS ontime_rate,
           avg(repeats) FILTER (delivery_status != 'OnTime') AS delayed_rate
    FROM first_orders JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT *, ontime_rate - delayed_rate AS gap,
       sqrt(ontime_rate * (1 - ontime_rate) / ontime_customers
            + delayed_rate * (1 - delayed_rate) / delayed_customers) AS std_error
FROM sides
