-- uses: seller_orders
WITH sizes AS (
    SELECT seller_id, carrier, ship_to_city, count(*) AS n FROM seller_orders GROUP BY ALL
)
SELECT min_orders, count(n) AS seller_lanes, count(DISTINCT seller_id) AS sellers,
       coalesce(sum(n), 0)::BIGINT AS delivered_orders, coalesce(max(n), 0) AS largest_group
FROM unnest([1, 5, 10, 25, 50, 100]) AS thresholds(min_orders) LEFT JOIN sizes ON n >= min_orders
GROUP BY ALL
