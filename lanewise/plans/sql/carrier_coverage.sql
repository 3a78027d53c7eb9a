SELECT carrier, count(DISTINCT ship_to_city) AS n_cities,
       coalesce(string_agg(DISTINCT ship_to_city, ',' ORDER BY ship_to_city), '') AS cities
FROM shipments
GROUP BY ALL
