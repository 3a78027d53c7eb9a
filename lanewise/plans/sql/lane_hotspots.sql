-- uses: completed_rows
WITH lanes AS (
    SELECT carrier, ship_to_city, count(*) AS n, sum(late) AS delayed,
           n >= 20 AND delayed > 0
               AND delayed * sum(n) OVER () >= 2 * n * sum(delayed) OVER () AS is_hotspot
    FROM completed_rows
    GROUP BY carrier, ship_to_city
)
SELECT carrier, ship_to_city, n AS delivered_orders,
       round((100 * delayed / n)::DECIMAL(38, 12), 1)::DOUBLE AS delayed_pct,
       (SELECT round((100 * sum(delayed) / sum(n))::DECIMAL(38, 12), 1)::DOUBLE
        FROM lanes WHERE NOT is_hotspot AND carrier != 'InHouse') AS baseline_pct,
       is_hotspot
FROM lanes
