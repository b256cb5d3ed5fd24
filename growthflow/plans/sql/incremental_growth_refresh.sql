-- uses: contributions, growth_status_rows
WITH known_before AS (
    SELECT user_id, list(DISTINCT month) AS months FROM contributions
    WHERE ingested_at < TIMESTAMP '2025-08-01' GROUP BY user_id
),
compared AS (
    SELECT user_id, activity_month,
           list_contains(months, activity_month) AS active,
           list_contains(months, CAST(activity_month - INTERVAL 1 MONTH AS DATE)) AS was_active,
           CASE WHEN activity_month > (SELECT max(list_max(months)) FROM known_before) THEN NULL
                WHEN activity_month = list_min(months) THEN 'new'
                WHEN active THEN if(was_active, 'retained', 'resurrected')
                WHEN was_active THEN 'churned'
           END AS old_status,
           status AS new_status
    FROM growth_status_rows LEFT JOIN known_before USING (user_id)
)
SELECT user_id, activity_month, old_status, new_status,
       if(old_status IS NULL, 'insert', 'update') AS action
FROM compared
WHERE old_status IS DISTINCT FROM new_status
