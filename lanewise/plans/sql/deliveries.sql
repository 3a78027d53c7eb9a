-- uses: completed_rows
SELECT DISTINCT * FROM completed_rows
