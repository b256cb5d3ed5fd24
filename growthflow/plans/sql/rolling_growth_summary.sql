-- uses: daily_activity
WITH reach AS (
    SELECT user_id, period, min(period) OVER (PARTITION BY user_id) AS first_day
    FROM daily_activity
),
user_days AS (
    SELECT user_id, period + age AS as_of_day, bool_or(age < 28) AS active,
           bool_or(age >= 28) AS was_active, bool_or(age < 28 AND period = first_day) AS is_new
    FROM (SELECT *, CAST(unnest(range(56)) AS INTEGER) AS age FROM reach)
    GROUP BY ALL
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 DAY)) AS DATE)
               AS as_of_day
    FROM daily_activity
)
SELECT as_of_day,
       count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (active AND was_active) AS retained_users,
       count(*) FILTER (active AND NOT was_active AND NOT is_new) AS resurrected_users,
       count(*) FILTER (NOT active) AS churned_users,
       count(*) FILTER (active) AS active_users,
       (new_users + resurrected_users) / nullif(churned_users, 0) AS quick_ratio
FROM calendar LEFT JOIN user_days USING (as_of_day)
GROUP BY as_of_day
