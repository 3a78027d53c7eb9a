-- uses: newest_shipments, deliveries, order_gmv, order_main_category
WITH parcels AS (
    SELECT order_id, carrier, ship_to_city, coalesce(category, 'Unknown') AS category,
           coalesce(gmv, 0) AS gmv, promised_delivery_date,
           CASE WHEN status IS NULL THEN 'unknown'
                WHEN status IN ('Delivered', 'Cancelled', 'Returned') THEN 'closed'
                WHEN promised_delivery_date <= (SELECT max(created_at)::DATE FROM market_orders)
                    THEN 'overdue'
                ELSE 'open' END AS state,
           (SELECT avg(past.late) FROM deliveries past
            WHERE past.carrier = parcel.carrier
              AND past.ship_to_city IS NOT DISTINCT FROM parcel.ship_to_city) AS lane_rate
    FROM newest_shipments parcel
    LEFT JOIN market_orders USING (order_id)
    LEFT JOIN order_gmv USING (order_id)
    LEFT JOIN order_main_category USING (order_id)
    WHERE delivery_status = 'InTransit' AND delivered_at IS NULL
)
SELECT * EXCLUDE (lane_rate),
       CASE state WHEN 'overdue' THEN 1 WHEN 'open' THEN lane_rate END AS late_chance,
       CASE state WHEN 'open' THEN gmv * lane_rate END AS expected_late_gmv
FROM parcels
