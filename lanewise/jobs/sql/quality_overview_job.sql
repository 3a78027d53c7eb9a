-- uses: order_status_mix, gmv_fee_totals, shipments_per_order
-- uses: unshipped_by_status, delivery_status_profile, delay_definition_gap
-- uses: promise_tiers
WITH summaries(report, row_count, total) AS (
    SELECT 'order_status_mix', count(*), sum(orders) FROM order_status_mix
    UNION ALL SELECT 'gmv_fee_totals', count(*), sum(0) FROM gmv_fee_totals
    UNION ALL SELECT 'shipments_per_order', count(*), sum(num_orders) FROM shipments_per_order
    UNION ALL SELECT 'unshipped_by_status', count(*), sum(n) FROM unshipped_by_status
    UNION ALL SELECT 'delivery_status_profile', count(*), sum(missing_delivered_date)
              FROM delivery_status_profile
    UNION ALL SELECT 'delay_definition_gap', count(*), sum(delivered_orders)
              FROM delay_definition_gap
    UNION ALL SELECT 'promise_tiers', count(*), sum(n) FROM promise_tiers
)
SELECT report, row_count, coalesce(total, 0)::BIGINT AS control_total FROM summaries
