-- uses: deliveries
WITH lanes AS (
    SELECT carrier, ship_to_city, count(*) AS n, sum(late) AS delayed, delayed / n AS rate,
           (SELECT avg(late) FROM deliveries WHERE carrier = 'InHouse') AS own_rate
    FROM deliveries
    WHERE ship_to_city IS NOT NULL
    GROUP BY carrier, ship_to_city
    HAVING n >= 20
), best AS (
    SELECT ship_to_city, carrier AS best_carrier, rate AS best_rate
    FROM lanes
    QUALIFY row_number() OVER (PARTITION BY ship_to_city ORDER BY rate, carrier) = 1
)
SELECT carrier, ship_to_city, n AS delivered_orders, delayed::BIGINT AS delayed_orders,
       best_carrier,
       round(greatest(delayed - n * best_rate, 0)::DECIMAL(38, 9), 2)::DOUBLE AS avoided_by_best,
       round(if(rate < own_rate, 0, delayed - n * own_rate)::DECIMAL(38, 9), 2)::DOUBLE
           AS avoided_at_own_rate
FROM lanes JOIN best USING (ship_to_city)
