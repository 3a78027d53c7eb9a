-- uses: view_metrics
WITH whole AS (
    SELECT * FROM view_metrics WHERE dimension = 'whole_view'
), categories AS (
    SELECT view_id, first(label ORDER BY gmv DESC, label) AS name,
           coalesce(round_even(round(100 * max(gmv) / nullif(sum(gmv), 0), 9), 0), 0)::BIGINT AS pct
    FROM view_metrics
    WHERE dimension = 'category'
    GROUP BY view_id
), rankings AS (
    SELECT view_id, dimension,
           list({name: label, pct: round_even(round(100 * delayed_order_rate, 9), 0)::INT}
                ORDER BY delayed_order_rate DESC, label) AS ranked
    FROM view_metrics
    WHERE outcomes > 0
    GROUP BY view_id, dimension
)
SELECT view_id, 1 AS position, 'gmv' AS topic,
       format('GMV in this view is ₹{:,.2f} Cr across {:,} orders.',
              round_even(gmv / 1e5, 0)::BIGINT / 100, orders) AS text
FROM whole
UNION ALL
SELECT view_id, 2, 'category', format('{} is the biggest category by GMV ({}% here).', name, pct)
FROM categories
UNION ALL
SELECT view_id, 3, 'carrier', format('Worst carrier: {} at {}% delayed; best: {} at {}%.',
                                     ranked[1].name, ranked[1].pct, ranked[-1].name, ranked[-1].pct)
FROM rankings WHERE dimension = 'carrier'
UNION ALL
SELECT view_id, 4, 'city',
       format('Worst city for delays: {} ({}% late).', ranked[1].name, ranked[1].pct)
FROM rankings WHERE dimension = 'city'
UNION ALL
SELECT view_id, 5, 'repeat', format('Overall repeat rate here is {:.1f}%.',
                                    round_even(round(repeat_rate * 1000, 9), 0) / 10)
FROM whole
