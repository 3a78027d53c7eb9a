-- uses: judged_lines
SELECT v[1]::BIGINT AS shipment_id, v[2]::BIGINT AS order_id, v[3] AS carrier, v[4] AS ship_to_city,
       v[5]::TIMESTAMP AS delivered_at, v[6] AS delivery_status
FROM judged_lines
WHERE outcome = 'loaded' AND table_name = 'shipments'
