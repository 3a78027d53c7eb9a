WITH counts AS (
    SELECT count(*) AS n,
           sum((delivery_status != 'OnTime')::INT) AS by_status,
           sum((delivered_at::DATE > promised_delivery_date)::INT) AS by_dates
    FROM shipments JOIN market_orders USING (order_id)
    WHERE delivered_at IS NOT NULL
)
SELECT n AS delivered_orders,
       round((100 * by_status / n)::DECIMAL(38, 12), 1)::DOUBLE AS pct_delayed_by_bucket,
       round((100 * by_dates / n)::DECIMAL(38, 12), 1)::DOUBLE AS pct_delayed_by_formula
FROM counts
