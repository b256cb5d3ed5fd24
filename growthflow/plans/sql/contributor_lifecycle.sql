-- uses: contributions, user_states, state_runs
SELECT *
FROM (
    SELECT user_id, min(month) AS first_month, max(month) AS last_month,
           count(DISTINCT month) AS active_months, count(*) AS contributions
    FROM contributions GROUP BY user_id
)
JOIN (
    SELECT user_id, max(length) AS longest_streak, count(*) - 1 AS comebacks
    FROM state_runs WHERE active GROUP BY user_id
) USING (user_id)
JOIN (
    SELECT user_id, arg_max(state, month) AS current_status FROM user_states GROUP BY user_id
) USING (user_id)
