-- uses: order_mart
SELECT dimension, value, sum(is_delayed) / count(*) AS delayed_rate,
       row_number() OVER (PARTITION BY dimension ORDER BY delayed_rate DESC, value)::INT AS rank
FROM order_mart UNPIVOT (value FOR dimension IN (city, carrier))
WHERE has_outcome = 1
GROUP BY dimension, value
