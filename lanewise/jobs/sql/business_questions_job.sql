-- uses: order_gmv, city_month_scorecard, first_order_delay_repeat
-- uses: seller_lane_performance, not_on_time_orders
WITH summaries(report, row_count, total) AS (
    SELECT 'order_gmv', count(*), sum(line_items) FROM order_gmv
    UNION ALL SELECT 'city_month_scorecard', count(*), sum(gmv) FROM city_month_scorecard
    UNION ALL SELECT 'first_order_delay_repeat', count(*), sum(repeated_customers)
              FROM first_order_delay_repeat
    UNION ALL SELECT 'seller_lane_performance', count(*), sum(delayed_gmv)
              FROM seller_lane_performance
    UNION ALL SELECT 'not_on_time_orders', count(*), count(delivered_at) FROM not_on_time_orders
)
SELECT report, row_count, coalesce(total, 0)::BIGINT AS control_total FROM summaries
