-- uses: judged_lines
SELECT v[1]::BIGINT AS order_item_id, v[2]::BIGINT AS order_id, v[3]::BIGINT AS product_id,
       v[4]::BIGINT AS seller_id, v[5]::INT AS quantity, v[6]::DECIMAL(12, 2) AS unit_price,
       v[7]::DECIMAL(5, 4) AS platform_fee_pct
FROM judged_lines
WHERE outcome = 'loaded' AND table_name = 'order_items'
