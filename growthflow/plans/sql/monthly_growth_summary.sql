-- uses: state_counts
SELECT * EXCLUDE (dormant_users),
       (new_users + resurrected_users) / nullif(churned_users, 0) AS quick_ratio
FROM state_counts
WHERE active_users + churned_users > 0
