-- uses: user_states
SELECT user_id, month AS activity_month, CAST(active AS INTEGER) AS is_active,
       nullif(state, 'dormant') AS status
FROM user_states
