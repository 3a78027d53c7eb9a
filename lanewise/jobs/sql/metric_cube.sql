-- uses: order_mart
SELECT month, city, category, carrier,
       coalesce(sum(gmv), 0)::DECIMAL(33, 2) AS gmv, count(*) AS orders,
       coalesce(avg(is_delayed) FILTER (has_outcome = 1), 0) AS delayed_order_rate,
       count(DISTINCT customer_id) FILTER (is_repeat_customer = 1)
           / greatest(count(DISTINCT customer_id), 1) AS repeat_rate
FROM order_mart
GROUP BY CUBE (month, city, category, carrier)
HAVING count(*) > 0
