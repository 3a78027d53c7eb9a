-- uses: completed_rows
SELECT ship_to_city, count(*) AS delivered_orders,
       if(count(delivery_status) > 0, round((100 * avg(late))::DECIMAL(38, 12), 1)::DOUBLE, NULL)
           AS delayed_pct
FROM completed_rows
GROUP BY ALL
