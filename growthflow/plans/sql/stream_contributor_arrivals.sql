-- uses: contributions, contribution_messages
WITH announced AS (
    SELECT * FROM (
        SELECT actor_login AS user_id, CAST(date_trunc('month', event_created_at) AS DATE) AS month,
               min(msg_offset) AS msg_offset
        FROM contribution_messages GROUP BY 1, 2
    ) ANTI JOIN contributions USING (user_id, month)
),
known AS (SELECT * FROM announced UNION SELECT user_id, month, NULL FROM contributions)
SELECT a.user_id, a.month AS activity_month, a.msg_offset,
       CASE WHEN max(k.month) IS NULL THEN 'new'
            WHEN max(k.month) = a.month - INTERVAL 1 MONTH THEN 'retained'
            ELSE 'resurrected'
       END AS status
FROM announced a
LEFT JOIN known k ON k.user_id = a.user_id AND k.month < a.month
    AND coalesce(k.msg_offset < a.msg_offset, true)
GROUP BY 1, 2, 3
