-- uses: newest_shipments, lane_hotspots, order_gmv
WITH last_deliveries AS (
    SELECT customer_id, order_id, carrier, ship_to_city, delivered_at, late
    FROM newest_shipments JOIN market_orders USING (order_id)
    WHERE delivered_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_id ORDER BY delivered_at DESC, order_id DESC)
), spend AS (
    SELECT customer_id, coalesce(sum(gmv), 0)::DECIMAL(33, 2) AS lifetime_gmv
    FROM market_orders LEFT JOIN order_gmv USING (order_id)
    GROUP BY customer_id
)
SELECT d.* EXCLUDE (late), lifetime_gmv,
       row_number() OVER (ORDER BY lifetime_gmv DESC, customer_id) AS rank
FROM last_deliveries d JOIN spend USING (customer_id)
WHERE late = 1
  AND EXISTS (FROM lane_hotspots h WHERE is_hotspot AND h.carrier = d.carrier
              AND h.ship_to_city IS NOT DISTINCT FROM d.ship_to_city)
  AND NOT EXISTS (FROM market_orders o WHERE o.customer_id = d.customer_id
                  AND o.order_id != d.order_id AND o.created_at > d.delivered_at)
