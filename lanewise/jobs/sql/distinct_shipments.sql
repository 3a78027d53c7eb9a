SELECT DISTINCT * FROM shipments
