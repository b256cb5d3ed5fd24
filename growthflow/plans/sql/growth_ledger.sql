-- uses: user_states
SELECT month AS activity_month,
       count(*) FILTER (was_active) AS opening_users,
       count(*) FILTER (active AND NOT was_active) AS gained_users,
       count(*) FILTER (state = 'churned') AS churned_users,
       count(*) FILTER (active) AS closing_users,
       count(*) FILTER (state = 'dormant') AS dormant_users,
       count(state) AS total_users,
       (opening_users - churned_users) / nullif(opening_users, 0) AS retention_rate
FROM user_states
GROUP BY month
