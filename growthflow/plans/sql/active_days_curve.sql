-- uses: contributions
WITH user_months AS (
    SELECT user_id, month, CAST(count(DISTINCT day(event_created_at)) AS INTEGER) AS active_days
    FROM contributions WHERE NOT starts_with(event_id, 'bf_') GROUP BY ALL
)
SELECT a.month AS activity_month, a.active_days, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY a.month) AS share,
       if(a.month < (SELECT max(month) FROM user_months), count(b.user_id), NULL)
           AS active_next_month
FROM user_months a
LEFT JOIN user_months b ON a.user_id = b.user_id AND b.month = a.month + INTERVAL 1 MONTH
GROUP BY a.month, a.active_days
