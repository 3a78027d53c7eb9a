-- uses: order_mart
WITH totals AS (SELECT category, sum(gmv)::DECIMAL(33, 2) AS gmv FROM order_mart GROUP BY ALL)
SELECT *, gmv / nullif(sum(gmv) OVER (), 0) AS share,
       row_number() OVER (ORDER BY gmv DESC, category)::INT AS rank
FROM totals
