-- uses: order_mart
WITH selected AS (
    SELECT view_id, order_mart.*, 'all' AS whole_view
    FROM dashboard_views JOIN order_mart
      ON (start_date IS NULL OR end_date IS NULL
          OR created_at::DATE BETWEEN start_date AND end_date)
     AND (cities IS NULL OR list_contains(cities, city))
     AND (categories IS NULL OR list_contains(categories, category))
     AND (carriers IS NULL OR list_contains(carriers, carrier))
)
SELECT view_id, dimension, label,
       coalesce(sum(gmv), 0)::DECIMAL(33, 2) AS gmv, count(*) AS orders,
       coalesce(avg(is_delayed) FILTER (has_outcome = 1), 0) AS delayed_order_rate,
       count(DISTINCT customer_id) FILTER (is_repeat_customer = 1)
           / greatest(count(DISTINCT customer_id), 1) AS repeat_rate,
       sum(has_outcome) AS outcomes, count(DISTINCT customer_id) AS customers
FROM selected UNPIVOT (label FOR dimension IN (whole_view, month, city, category, carrier))
GROUP BY view_id, dimension, label
