-- uses: contributions
SELECT DISTINCT '' AS scope, user_id, CAST(event_created_at AS DATE) AS period,
       period + 1 AS period_after
FROM contributions
