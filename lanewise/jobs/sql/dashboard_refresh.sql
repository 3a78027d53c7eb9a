-- uses: view_metrics
WITH panels AS (
    SELECT view_id, 'kpi' AS panel, 'whole_view' AS dimension,
           unnest(['GMV', 'orders', 'delayed_order_rate', 'repeat_rate']) AS metric
    FROM dashboard_views
    UNION ALL
    SELECT view_id, 'series', 'month', metric FROM dashboard_views
    UNION ALL
    SELECT view_id, 'breakdown', if(breakdown = 'carrier', 'carrier', 'city'), metric
    FROM dashboard_views
)
SELECT view_id, panel, label, metric,
       CASE metric WHEN 'GMV' THEN gmv::DOUBLE WHEN 'orders' THEN orders
                   WHEN 'delayed_order_rate' THEN delayed_order_rate
                   WHEN 'repeat_rate' THEN repeat_rate END AS value
FROM panels JOIN view_metrics USING (view_id, dimension)
