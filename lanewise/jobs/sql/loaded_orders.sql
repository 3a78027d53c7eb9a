-- uses: judged_lines
SELECT v[1]::BIGINT AS order_id, v[2]::BIGINT AS customer_id, v[3]::TIMESTAMP AS created_at,
       v[4] AS status, v[5]::DATE AS promised_delivery_date, v[6]::INT AS is_fast_delivery_eligible
FROM judged_lines
WHERE outcome = 'loaded' AND table_name = 'market_orders'
