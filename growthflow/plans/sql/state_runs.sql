-- Each user's unbroken runs of active or of inactive months, from the first contribution on.
-- uses: user_states, calendar_months
SELECT user_id, run, active, count(*) AS length,
       max(month) = (SELECT max(month) FROM calendar_months) AS is_open
FROM (
    SELECT *,
           count(*) FILTER (active <> was_active) OVER (PARTITION BY user_id ORDER BY month) AS run
    FROM user_states WHERE state IS NOT NULL
)
GROUP BY user_id, run, active
