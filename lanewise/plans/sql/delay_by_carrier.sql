-- uses: completed_rows
SELECT carrier, count(*) AS delivered_orders,
       if(count(delivery_status) > 0, sum(late), NULL)::BIGINT AS delayed_orders,
       round((100 * delayed_orders / delivered_orders)::DECIMAL(38, 12), 1)::DOUBLE AS delayed_pct
FROM completed_rows
GROUP BY carrier
