-- uses: monthly_gmv_city_category, category_gmv_share, monthly_orders_customers
-- uses: monthly_repeat_rate, delay_by_carrier, delay_by_city
-- uses: delay_city_carrier_pivot
WITH summaries(report, row_count, total) AS (
    SELECT 'monthly_gmv_city_category', count(*), sum(gmv)
              FROM monthly_gmv_city_category
    UNION ALL SELECT 'category_gmv_share', count(*), sum(gmv) FROM category_gmv_share
    UNION ALL SELECT 'monthly_orders_customers', count(*), sum(unique_active_customers)
              FROM monthly_orders_customers
    UNION ALL SELECT 'monthly_repeat_rate', count(*), sum(repeat_customers)
              FROM monthly_repeat_rate
    UNION ALL SELECT 'delay_by_carrier', count(*), sum(delayed_orders) FROM delay_by_carrier
    UNION ALL SELECT 'delay_by_city', count(*), sum(delivered_orders) FROM delay_by_city
    UNION ALL SELECT 'delay_city_carrier_pivot', count(*), sum(inhouse_pct)
              FROM delay_city_carrier_pivot
)
SELECT report, row_count, coalesce(total, 0)::BIGINT AS control_total FROM summaries
