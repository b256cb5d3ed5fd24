-- uses: contributions
SELECT DISTINCT '' AS scope, user_id, CAST(date_trunc('week', event_created_at) AS DATE) AS period,
       period + 7 AS period_after
FROM contributions
