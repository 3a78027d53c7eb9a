-- uses: first_orders
WITH waits AS (
    SELECT first_order_delay_status AS side, next_at,
           ceil(epoch(coalesce(next_at, (SELECT max(created_at) FROM market_orders)) - first_at)
                / 86400)::INT AS wait_days
    FROM first_orders
), steps AS (
    SELECT side, wait_days, count(next_at) AS repeated,
           (SELECT count(*) FROM waits longer
            WHERE longer.side = waits.side AND longer.wait_days >= waits.wait_days) AS at_risk
    FROM waits
    GROUP BY side, wait_days
    HAVING repeated > 0
)
SELECT side AS first_order_delay_status, wait_days, at_risk, repeated,
       1 - product(1 - repeated / at_risk) OVER (PARTITION BY side ORDER BY wait_days)
           AS repeat_probability
FROM steps
