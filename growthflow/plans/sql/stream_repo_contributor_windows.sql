-- uses: contribution_messages
SELECT repo_name, time_bucket(INTERVAL 10 MINUTE, event_created_at) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       count(DISTINCT (event_id, event_type, actor_login, event_created_at)) AS contributions,
       count(DISTINCT actor_login) AS contributors
FROM contribution_messages
WHERE window_end <= (SELECT max(event_created_at) FROM contribution_messages) - INTERVAL 10 MINUTE
GROUP BY 1, 2
