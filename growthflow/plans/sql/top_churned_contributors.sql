-- uses: contributions, user_states
SELECT s.month AS activity_month,
       CAST(row_number() OVER (PARTITION BY s.month ORDER BY count(*) DESC, s.user_id) AS INTEGER)
           AS place,
       s.user_id, count(*) AS recent_contributions,
       any_value(list_min([m FOR m IN s.months IF m > s.month])) AS returned_month
FROM user_states s
JOIN contributions c
  ON c.user_id = s.user_id AND c.month < s.month AND c.month >= s.month - INTERVAL 3 MONTH
WHERE s.state = 'churned'
GROUP BY s.month, s.user_id
QUALIFY place <= 10
