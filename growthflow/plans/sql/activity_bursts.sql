-- uses: live_events
WITH pauses AS (
    SELECT *, event_created_at > INTERVAL 10 MINUTE
               + lag(event_created_at) OVER (PARTITION BY repo_name ORDER BY event_created_at)
               AS resumes
    FROM live_events WHERE NOT contains(lower(actor_login), '[bot]')
),
runs AS (
    SELECT *,
           count(*) FILTER (resumes) OVER (PARTITION BY repo_name ORDER BY event_created_at) AS run
    FROM pauses
),
shares AS (
    SELECT *, count(*) OVER (PARTITION BY repo_name, run, actor_login) AS own FROM runs
)
SELECT repo_name, min(event_created_at) AS burst_start, max(event_created_at) AS burst_end,
       count(*) AS events, count(DISTINCT actor_login) AS users,
       first(actor_login ORDER BY own DESC, actor_login) AS top_login, max(own) AS top_login_events
FROM shares
GROUP BY repo_name, run
HAVING count(*) >= 3
