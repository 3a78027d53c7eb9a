SELECT status AS order_status, count(*) AS orders,
       round((100 * count(*) / (SELECT count(*) FROM market_orders))::DECIMAL(38, 12), 1)::DOUBLE
           AS pct
FROM market_orders
GROUP BY ALL
