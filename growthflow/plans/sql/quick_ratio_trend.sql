-- uses: monthly_growth_summary
WITH sides AS (
    SELECT activity_month, quick_ratio, CAST(1 AS DOUBLE) AS break_even,
           CASE sign(quick_ratio - 1) WHEN 1 THEN 'growing' WHEN 0 THEN 'even'
                WHEN -1 THEN 'shrinking' END AS direction
    FROM monthly_growth_summary
)
SELECT *, coalesce(direction <> 'even' AND direction <> (
    SELECT arg_max(b.direction, b.activity_month) FROM sides b
    WHERE b.activity_month < a.activity_month AND b.direction <> 'even'), false) AS crossed
FROM sides a
