SELECT round(sum(quantity * unit_price) * 0.000000001, 2) || ' E9' AS gmv,
       round(sum(quantity * unit_price * platform_fee_pct) * 0.000000001, 2) || ' E9'
           AS platform_fee
FROM order_items
