WITH lines AS (
    SELECT product_id, quantity * unit_price AS amount, sum(amount) OVER () AS total
    FROM order_items
)
SELECT category, round(sum(amount))::BIGINT AS gmv,
       round((100 * sum(amount) / nullif(max(total), 0))::DECIMAL(38, 12), 1)::DOUBLE AS pct_of_gmv
FROM lines JOIN products USING (product_id)
GROUP BY ALL
