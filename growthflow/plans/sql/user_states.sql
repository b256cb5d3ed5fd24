-- Every contributor in every month, with a state that is null before the first contribution.
-- uses: contributions, calendar_months
WITH users AS (SELECT user_id, list(DISTINCT month) AS months FROM contributions GROUP BY user_id),
grid AS (SELECT *, unnest((SELECT list(month) FROM calendar_months)) AS month FROM users)
SELECT user_id, month, months,
       list_contains(months, month) AS active,
       list_contains(months, CAST(month - INTERVAL 1 MONTH AS DATE)) AS was_active,
       CASE WHEN month < list_min(months) THEN NULL
            WHEN month = list_min(months) THEN 'new'
            WHEN active THEN if(was_active, 'retained', 'resurrected')
            ELSE if(was_active, 'churned', 'dormant')
       END AS state
FROM grid
