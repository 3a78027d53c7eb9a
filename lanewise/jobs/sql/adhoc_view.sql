SELECT 0 AS view_id, DATE '2023-07-15' AS start_date, DATE '2024-05-20' AS end_date,
       NULL::VARCHAR[] AS cities, ['Gadgets', 'Apparel', 'Home, Bath & Garden'] AS categories,
       ['InHouse', 'Parcelwick', 'Zephrail', 'Unshipped'] AS carriers,
       'repeat_rate' AS metric, 'city' AS breakdown
