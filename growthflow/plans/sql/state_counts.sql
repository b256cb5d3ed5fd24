-- The users in each state for every calendar month.
-- uses: user_states
SELECT month AS activity_month,
       count(*) FILTER (state = 'new') AS new_users,
       count(*) FILTER (state = 'retained') AS retained_users,
       count(*) FILTER (state = 'resurrected') AS resurrected_users,
       count(*) FILTER (state = 'churned') AS churned_users,
       count(*) FILTER (state = 'dormant') AS dormant_users,
       count(*) FILTER (active) AS active_users
FROM user_states
GROUP BY month
