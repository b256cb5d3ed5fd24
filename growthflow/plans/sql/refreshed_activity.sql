-- User months of the event table once messages, feed pages and history have been added to it.
-- uses: first_deliveries, publish_feed_events, placeholder_events
WITH candidates AS (
    SELECT *, 1 AS precedence FROM raw_events
    UNION ALL BY NAME SELECT *, 2 AS precedence FROM first_deliveries
    UNION ALL BY NAME
    SELECT event_id, event_type, actor_login, 3 AS precedence,
           try_cast(regexp_extract(event_created_at,
               '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$')
               || if(regexp_matches(event_created_at, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
               AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_created_at
    FROM publish_feed_events
    UNION ALL BY NAME SELECT *, 4 AS precedence FROM placeholder_events
),
winners AS (
    SELECT * FROM candidates WHERE event_created_at IS NOT NULL
    QUALIFY precedence = min(precedence) OVER (PARTITION BY event_id)
)
SELECT DISTINCT '' AS scope, actor_login AS user_id,
       CAST(date_trunc('month', event_created_at) AS DATE) AS period,
       CAST(period + INTERVAL 1 MONTH AS DATE) AS period_after
FROM winners
WHERE NOT contains(lower(actor_login), '[bot]')
  AND event_type IN (
      'PushEvent', 'PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent', 'PullRequestReviewEvent')
