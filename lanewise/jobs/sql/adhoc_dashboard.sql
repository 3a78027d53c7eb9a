-- uses: adhoc_view AS dashboard_views, view_metrics, dashboard_refresh, slice_insights
WITH figures AS (
    SELECT panel, label, metric, value FROM dashboard_refresh
    UNION ALL
    SELECT dimension || '_delay', label, 'delayed_order_rate', delayed_order_rate
    FROM view_metrics WHERE dimension IN ('carrier', 'city') AND outcomes > 0
    UNION ALL
    SELECT dimension, label, 'GMV', gmv::DOUBLE FROM view_metrics WHERE dimension = 'category'
)
SELECT *, CASE WHEN panel NOT IN ('kpi', 'series')
               THEN row_number() OVER (PARTITION BY panel ORDER BY value DESC, label)::INT
          END AS position, NULL::VARCHAR AS text
FROM figures
UNION ALL
SELECT 'insight', topic, NULL, NULL, position, text FROM slice_insights
