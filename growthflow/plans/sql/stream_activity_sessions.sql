-- uses: valid_messages
WITH counted AS (
    SELECT DISTINCT event_id, event_type, actor_login, repo_name, event_created_at AS happened
    FROM valid_messages WHERE NOT contains(lower(actor_login), '[bot]')
),
pauses AS (
    SELECT *, happened > lag(happened) OVER (PARTITION BY actor_login ORDER BY happened)
                  + INTERVAL 10 MINUTE AS resumes
    FROM counted
),
runs AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY actor_login ORDER BY happened) AS run
    FROM pauses
)
SELECT actor_login, min(happened) AS session_start,
       max(happened) + INTERVAL 10 MINUTE AS session_end, count(*) AS events
FROM runs
GROUP BY actor_login, run
HAVING count(*) >= 2 AND session_end + INTERVAL 10 MINUTE
    <= (SELECT date_trunc('millisecond', max(happened)) FROM counted)
