-- uses: monthly_totals
SELECT month, city, category, round(gmv)::BIGINT AS gmv FROM monthly_totals
