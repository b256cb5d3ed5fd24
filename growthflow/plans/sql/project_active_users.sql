-- uses: user_states, status_transitions, calendar_months
WITH RECURSIVE base AS (SELECT month FROM calendar_months ORDER BY month DESC LIMIT 12),
observed AS (
    SELECT from_status, to_status,
           sum(users) / sum(sum(users)) OVER (PARTITION BY from_status) AS chance
    FROM status_transitions WHERE activity_month IN (SELECT month FROM base)
    GROUP BY from_status, to_status
),
chances AS (
    SELECT * FROM observed
    UNION ALL
    SELECT *, 1 FROM (VALUES ('new', 'churned'), ('retained', 'churned'),
        ('resurrected', 'churned'), ('churned', 'dormant'), ('dormant', 'dormant')) v(origin, goal)
    WHERE origin NOT IN (SELECT from_status FROM observed)
),
walk(step, state, users) AS (
    SELECT 0, state, CAST(count(*) AS DOUBLE) FROM user_states
    WHERE month = (SELECT max(month) FROM base) GROUP BY state
    UNION ALL (
        SELECT step + 1, to_status, sum(users * chance)
        FROM walk JOIN chances ON state = from_status WHERE step < 12 GROUP BY step, to_status
        UNION ALL
        SELECT DISTINCT step + 1, 'new', (
            SELECT count(*) / 12 FROM user_states
            WHERE state = 'new' AND month IN (SELECT month FROM base))
        FROM walk WHERE step < 12
    )
)
SELECT step AS months_ahead,
       CAST((SELECT max(month) FROM base) + to_months(step) AS DATE) AS activity_month,
       sum(if(state = 'new', users, 0)) AS new_users,
       sum(if(state = 'retained', users, 0)) AS retained_users,
       sum(if(state = 'resurrected', users, 0)) AS resurrected_users,
       sum(if(state = 'churned', users, 0)) AS churned_users,
       sum(if(state = 'dormant', users, 0)) AS dormant_users,
       new_users + retained_users + resurrected_users AS active_users
FROM walk WHERE step > 0 GROUP BY step
