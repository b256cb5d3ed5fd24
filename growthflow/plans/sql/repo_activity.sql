-- uses: contributions
SELECT DISTINCT repo_name AS scope, user_id, month AS period,
       CAST(month + INTERVAL 1 MONTH AS DATE) AS period_after
FROM contributions
