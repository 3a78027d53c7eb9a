-- uses: order_gmv, monthly_totals, monthly_orders_customers, completed_rows
-- uses: kpi_summary, repeat_customer_flag
WITH raw_gmv AS (
    SELECT coalesce(sum(quantity * unit_price), 0)::DOUBLE FROM order_items
), checks(check_name, expected, actual) AS (
    SELECT 'gmv_by_order', (FROM raw_gmv), (SELECT sum(gmv)::DOUBLE FROM order_gmv)
    UNION ALL SELECT 'gmv_joined', (FROM raw_gmv), (SELECT sum(gmv) FROM monthly_totals)
    UNION ALL SELECT 'mart_gmv', (FROM raw_gmv), (SELECT gmv FROM kpi_summary)
    UNION ALL SELECT 'orders_by_month', (SELECT count(*) FROM market_orders),
                     (SELECT sum(number_of_orders) FROM monthly_orders_customers)
    UNION ALL SELECT 'mart_orders', (SELECT count(*) FROM market_orders),
                     (SELECT orders FROM kpi_summary)
    UNION ALL SELECT 'mart_delayed_rate', (SELECT avg(late) FROM completed_rows),
                     (SELECT delayed_order_rate FROM kpi_summary)
    UNION ALL SELECT 'mart_repeat_rate', (SELECT sum(is_repeat_customer) / count(*)
                                          FROM repeat_customer_flag),
                     (SELECT repeat_rate FROM kpi_summary)
), filled AS (
    SELECT check_name, coalesce(expected, 0) AS expected, coalesce(actual, 0) AS actual FROM checks
)
SELECT *, expected = actual AS ok FROM filled
