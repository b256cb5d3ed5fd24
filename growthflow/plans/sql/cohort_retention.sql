-- uses: user_states
SELECT list_min(months) AS cohort_month,
       CAST(date_diff('month', list_min(months), month) AS INTEGER) AS months_since,
       count(*) AS cohort_users, count(*) FILTER (active) AS active_users,
       active_users / cohort_users AS retention
FROM user_states
WHERE state IS NOT NULL
GROUP BY 1, 2
