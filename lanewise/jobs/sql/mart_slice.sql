-- uses: order_mart
SELECT * FROM order_mart
WHERE created_at::DATE BETWEEN '2023-03-15' AND '2024-02-29'
  AND city IN ('Avrenhold', 'Hírsavel', 'Ixmere, Old Town')
  AND category IN ('Gadgets', 'Home, Bath & Garden')
  AND carrier IN ('InHouse', 'Parcelwick', 'Unshipped')
