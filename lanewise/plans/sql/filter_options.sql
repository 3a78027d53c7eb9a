-- uses: order_mart
SELECT 'city' AS dimension, city AS value FROM order_mart
UNION SELECT 'category', category FROM order_mart
UNION SELECT 'carrier', carrier FROM order_mart
