-- uses: monthly_growth_summary
SELECT 1 + row_number() OVER (ORDER BY activity_month) AS line_no, * FROM monthly_growth_summary
