-- The active user months under each rule for what counts as activity.
-- uses: contributions
WITH counted AS (
    SELECT *, 'standard' AS scope FROM contributions
    UNION ALL BY NAME
    SELECT *, 'with_bots' AS scope FROM raw_events
    WHERE event_type IN ('PushEvent', 'PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent',
                         'PullRequestReviewEvent')
    UNION ALL BY NAME
    SELECT *, 'any_event_type' AS scope FROM raw_events
    WHERE NOT contains(lower(actor_login), '[bot]')
    UNION ALL BY NAME
    SELECT *, 'code_only' AS scope FROM contributions
    WHERE event_type IN ('PushEvent', 'PullRequestEvent')
    UNION ALL BY NAME
    SELECT *, 'without_history' AS scope FROM contributions WHERE NOT starts_with(event_id, 'bf_')
)
SELECT DISTINCT scope, actor_login AS user_id,
       CAST(date_trunc('month', event_created_at) AS DATE) AS period,
       CAST(period + INTERVAL 1 MONTH AS DATE) AS period_after
FROM counted
