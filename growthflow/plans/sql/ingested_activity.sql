-- User months of the event table once the messages have been added to it.
-- uses: ingest_raw_events
SELECT DISTINCT '' AS scope, actor_login AS user_id,
       CAST(date_trunc('month', event_created_at) AS DATE) AS period,
       CAST(period + INTERVAL 1 MONTH AS DATE) AS period_after
FROM ingest_raw_events
WHERE NOT contains(lower(actor_login), '[bot]')
  AND event_type IN (
      'PushEvent', 'PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent', 'PullRequestReviewEvent')
