-- uses: deliveries
WITH daily AS (
    SELECT carrier, ship_to_city, delivered_at::DATE AS delivery_date,
           count(*) AS delivered_orders, sum(late)::BIGINT AS delayed_orders
    FROM deliveries
    GROUP BY ALL
)
SELECT d.*, sum(past.delivered_orders)::BIGINT AS delivered_28d,
       sum(past.delayed_orders) / sum(past.delivered_orders) AS delayed_rate_28d
FROM daily d
JOIN daily past ON past.carrier = d.carrier
               AND past.ship_to_city IS NOT DISTINCT FROM d.ship_to_city
               AND d.delivery_date - past.delivery_date BETWEEN 0 AND 27
GROUP BY ALL
