-- uses: contributions
WITH firsts AS (
    SELECT first(event_id ORDER BY event_created_at, event_id) AS event_id
    FROM contributions WHERE event_created_at < TIMESTAMP '2025-01-01'
    GROUP BY user_id, repo_name, month
)
SELECT *, event_created_at < TIMESTAMP '2025-01-01' AND event_id NOT IN (FROM firsts) AS archived
FROM raw_events
