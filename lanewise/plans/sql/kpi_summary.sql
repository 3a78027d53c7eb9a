-- uses: order_mart
WITH metrics AS (
    SELECT
        coalesce(sum(gmv), 0)::DECIMAL(33, 2) AS gmv, count(*) AS orders,
        coalesce(avg(is_delayed) FILTER (has_outcome = 1), 0) AS delayed_order_rate,
        count(DISTINCT customer_id) FILTER (is_repeat_customer = 1)
            / greatest(count(DISTINCT customer_id), 1) AS repeat_rate
    FROM order_mart
)
SELECT *, format('₹{:,.2f} Cr', round_even(gmv / 1e5, 0) / 100) AS gmv_label,
       format('{:,}', orders) AS orders_label,
       format('{:.1f}%', round_even(round(delayed_order_rate * 1000, 9), 0) / 10)
           AS delayed_order_rate_label,
       format('{:.1f}%', round_even(round(repeat_rate * 1000, 9), 0) / 10) AS repeat_rate_label
FROM metrics
