-- uses: user_states
SELECT user_id, month AS activity_month, state AS status,
       list_max([m FOR m IN months IF m < month]) AS previous_active_month
FROM user_states
WHERE state <> 'dormant'
