-- uses: monthly_growth_summary
SELECT activity_month,
       unnest(['new', 'retained', 'resurrected', 'churned']) AS status,
       unnest([new_users, retained_users, resurrected_users, -churned_users]) AS users
FROM monthly_growth_summary
