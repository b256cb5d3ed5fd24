-- The stored events that count as contributing.
SELECT *, actor_login AS user_id, CAST(date_trunc('month', event_created_at) AS DATE) AS month
FROM raw_events
WHERE NOT contains(lower(actor_login), '[bot]')
  AND event_type IN (
      'PushEvent', 'PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent', 'PullRequestReviewEvent')
