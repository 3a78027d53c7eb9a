-- uses: deliveries
SELECT date_trunc('week', delivered_at)::DATE AS week_start, carrier, ship_to_city,
       count(*) AS delivered_orders, sum(late)::BIGINT AS delayed_orders,
       count(*) >= 10 AND 2 * sum(late) >= count(*) AS is_alert
FROM deliveries
GROUP BY ALL
