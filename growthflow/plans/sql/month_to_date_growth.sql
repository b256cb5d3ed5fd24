-- uses: contributions, user_states
SELECT month AS activity_month,
       count(early) AS active_users,
       count(early) FILTER (state = 'new') AS new_users,
       count(early) FILTER (state = 'retained') AS retained_users,
       count(early) FILTER (state = 'resurrected') AS resurrected_users,
       count(*) FILTER (was_active AND early IS NULL) AS not_back_users
FROM user_states
LEFT JOIN (
    SELECT DISTINCT user_id, month, true AS early FROM contributions
    WHERE day(event_created_at) <= 10
) USING (user_id, month)
GROUP BY month
