-- uses: distinct_shipments AS shipments, report_figures
SELECT * FROM report_figures
