-- uses: order_mart AS starting_mart, updated_mart
SELECT updated_mart.*,
       CASE WHEN starting_mart.order_id IS NULL THEN 'inserted'
            WHEN starting_mart = updated_mart THEN 'unchanged' ELSE 'updated' END AS change_type
FROM updated_mart LEFT JOIN starting_mart ON starting_mart.order_id = updated_mart.order_id
