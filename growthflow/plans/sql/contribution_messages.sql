-- uses: valid_messages
SELECT * FROM valid_messages
WHERE NOT contains(lower(actor_login), '[bot]')
  AND event_type IN (
      'PushEvent', 'PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent', 'PullRequestReviewEvent')
