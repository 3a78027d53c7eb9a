-- uses: monthly_totals
SELECT * FROM monthly_totals
