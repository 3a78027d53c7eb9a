-- uses: order_main_category
WITH lines AS (
    SELECT coalesce(p.category, 'Unknown') AS own, coalesce(m.category, 'Unknown') AS main,
           coalesce(quantity * unit_price, 0) AS amount
    FROM order_items
    LEFT JOIN products p USING (product_id)
    LEFT JOIN order_main_category m USING (order_id)
), by_order AS (SELECT main AS own, sum(amount) AS whole FROM lines GROUP BY main)
SELECT own AS category, sum(amount)::DECIMAL(33, 2) AS line_gmv,
       coalesce(max(whole), 0)::DECIMAL(33, 2) AS order_gmv,
       (order_gmv - line_gmv)::DECIMAL(33, 2) AS difference
FROM lines LEFT JOIN by_order USING (own)
GROUP BY own
