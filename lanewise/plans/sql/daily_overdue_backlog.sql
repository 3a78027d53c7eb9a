WITH open_days AS (
    SELECT carrier, promised_delivery_date,
           unnest(generate_series(
               created_at::DATE,
               least(delivered_at::DATE - 1, (SELECT max(created_at)::DATE FROM market_orders)),
               INTERVAL 1 DAY
           ))::DATE AS backlog_date
    FROM (SELECT DISTINCT * FROM shipments) JOIN market_orders USING (order_id)
)
SELECT carrier, backlog_date, count(*) AS open_shipments,
       count(*) FILTER (promised_delivery_date <= backlog_date) AS overdue_shipments
FROM open_days
GROUP BY ALL
