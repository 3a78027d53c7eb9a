-- uses: judged_lines
SELECT v[1]::BIGINT AS customer_id, v[2] AS city, v[3] AS segment
FROM judged_lines
WHERE outcome = 'loaded' AND table_name = 'customers'
