SELECT actor_login, count(*) AS events,
       count(*) FILTER (event_type IN ('PushEvent', 'PullRequestEvent', 'IssuesEvent',
           'IssueCommentEvent', 'PullRequestReviewEvent')) AS listed_events,
       count(DISTINCT repo_name) AS repo_names,
       min(event_created_at) AS first_event_at, max(event_created_at) AS last_event_at,
       count(*) / (SELECT count(*) FROM raw_events) AS event_share
FROM raw_events
WHERE contains(lower(actor_login), '[bot]')
GROUP BY actor_login
