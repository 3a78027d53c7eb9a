SELECT min(created_at)::DATE AS min_date, max(created_at)::DATE AS max_date
FROM market_orders SEMI JOIN customers USING (customer_id)
