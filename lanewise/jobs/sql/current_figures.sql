-- uses: orders_upsert AS market_orders, stream_shipments_upsert AS shipments, report_figures
SELECT * FROM report_figures
