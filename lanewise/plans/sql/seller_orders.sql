-- uses: completed_rows
SELECT seller_id, order_id, carrier, ship_to_city, delivery_status, delivered_at,
       coalesce(delivery_status IN ('Late_1_2d', 'Late_3_5d', 'Late_5p'), false) AS in_late_bucket,
       delivered_at::DATE - promised_delivery_date AS days_past_promise,
       sum(quantity * unit_price) AS worth
FROM completed_rows JOIN market_orders USING (order_id) JOIN order_items USING (order_id)
GROUP BY ALL
