-- uses: renamed_repo_activity, user_states
WITH present AS (SELECT scope, user_id, period AS month FROM renamed_repo_activity),
expected AS (SELECT scope, user_id, period_after AS month FROM renamed_repo_activity),
moves AS (
    SELECT *, true AS joined FROM (SELECT * FROM present EXCEPT SELECT * FROM expected)
    UNION ALL
    SELECT *, false FROM (SELECT * FROM expected EXCEPT SELECT * FROM present)
)
SELECT scope AS repo_name, month AS activity_month,
       count(*) FILTER (joined AND state = 'new') AS newcomers,
       count(*) FILTER (joined AND state = 'retained') AS from_other_repos,
       count(*) FILTER (joined AND state = 'resurrected') AS back_from_break,
       count(*) FILTER (NOT joined AND active) AS to_other_repos,
       count(*) FILTER (NOT joined AND NOT active) AS gone_inactive
FROM moves JOIN user_states USING (user_id, month)
GROUP BY scope, month
