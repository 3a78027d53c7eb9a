-- uses: judged_lines
SELECT v[1]::BIGINT AS product_id, v[2] AS title, v[3] AS category
FROM judged_lines
WHERE outcome = 'loaded' AND table_name = 'products'
