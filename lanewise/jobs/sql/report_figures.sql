-- uses: city_month_scorecard, lane_hotspots, first_order_delay_repeat
SELECT 'city_month_scorecard' AS report, month AS key_1, city AS key_2,
       unnest(['gmv', 'number_of_orders', 'unique_customers', 'repeat_purchase_rate']) AS measure,
       unnest([gmv::DOUBLE, number_of_orders, unique_customers, repeat_purchase_rate]) AS value
FROM city_month_scorecard
UNION ALL
SELECT 'lane_hotspots', carrier, ship_to_city,
       unnest(['delivered_orders', 'delayed_pct', 'is_hotspot']),
       unnest([delivered_orders, delayed_pct, is_hotspot::DOUBLE])
FROM lane_hotspots
UNION ALL
SELECT 'first_order_delay_repeat', first_order_delay_status, NULL,
       unnest(['customers', 'repeat_rate_90d']), unnest([customers, repeat_rate_90d])
FROM first_order_delay_repeat
