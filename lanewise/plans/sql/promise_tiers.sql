SELECT (promised_delivery_date - created_at::DATE)::INT AS promise_days,
       is_fast_delivery_eligible AS fast, count(*) AS n
FROM market_orders
GROUP BY ALL
