-- uses: first_orders
SELECT first_order_delay_status, count(*) AS customers, sum(repeats)::BIGINT AS repeated_customers,
       round(avg(repeats)::DECIMAL(38, 12), 4)::DOUBLE AS repeat_rate_90d
FROM first_orders
GROUP BY ALL
