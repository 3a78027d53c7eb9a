-- uses: judged_lines
SELECT v[1]::BIGINT AS seller_id, v[2] AS seller_name, v[3] AS city
FROM judged_lines
WHERE outcome = 'loaded' AND table_name = 'sellers'
