-- uses: seller_orders
SELECT seller_id, carrier, ship_to_city, count(*) AS delivered_orders,
       round(sum(worth))::BIGINT AS total_gmv,
       round(sum(if(in_late_bucket, worth, 0)))::BIGINT AS delayed_gmv,
       round(avg(in_late_bucket::INT)::DECIMAL(38, 12), 4)::DOUBLE AS delayed_order_rate,
       round((avg(days_past_promise) FILTER (in_late_bucket))::DECIMAL(38, 12), 2)::DOUBLE
           AS avg_delay_days
FROM seller_orders
GROUP BY ALL
HAVING delivered_orders >= 25
