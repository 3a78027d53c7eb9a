-- uses: deliveries
WITH own AS (
    SELECT ship_to_city, avg(late) AS own_rate, count(*) AS own_orders
    FROM deliveries
    WHERE carrier = 'InHouse'
    GROUP BY ALL
)
SELECT carrier, count(DISTINCT ship_to_city) AS shared_cities,
       count(DISTINCT ship_to_city) FILTER (own_orders < 20) AS thin_cities,
       count(*) AS delivered_orders,
       sum(late)::BIGINT AS delayed_orders, kahan_sum(own_rate) AS expected_at_own_rate,
       delayed_orders / nullif(expected_at_own_rate, 0) AS multiple
FROM deliveries JOIN own USING (ship_to_city)
WHERE carrier != 'InHouse'
GROUP BY carrier
