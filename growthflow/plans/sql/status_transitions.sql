-- uses: user_states
SELECT b.month AS activity_month, a.state AS from_status, b.state AS to_status, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY b.month, a.state) AS share
FROM user_states a
JOIN user_states b ON a.user_id = b.user_id AND b.month = a.month + INTERVAL 1 MONTH
WHERE a.state IS NOT NULL
GROUP BY b.month, a.state, b.state
