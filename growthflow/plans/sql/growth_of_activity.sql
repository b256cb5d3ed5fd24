-- The growth summary of a preceding table activity(scope, user_id, period, period_after).
WITH firsts AS (SELECT scope, user_id, min(period) AS first_period FROM activity GROUP BY ALL),
present AS (SELECT scope, user_id, period, true AS active FROM activity),
expected AS (SELECT scope, user_id, period_after AS period, true AS was_active FROM activity)
SELECT scope, period,
       count(*) FILTER (period = first_period) AS new_users,
       count(*) FILTER (active AND was_active) AS retained_users,
       count(*) FILTER (period > first_period AND was_active IS NULL) AS resurrected_users,
       count(*) FILTER (active IS NULL) AS churned_users,
       count(active) AS active_users,
       (new_users + resurrected_users) / nullif(churned_users, 0) AS quick_ratio
FROM (SELECT * FROM present FULL JOIN expected USING (scope, user_id, period))
JOIN firsts USING (scope, user_id)
WHERE period <= (SELECT max(period) FROM activity)
GROUP BY scope, period
