-- uses: valid_messages
SELECT event_id, count(msg_offset) AS deliveries, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(ingested_at) > 0 AS already_stored,
       count(DISTINCT (event_type, actor_login, repo_name, event_created_at)) AS versions
FROM (SELECT * FROM valid_messages UNION ALL BY NAME SELECT * FROM raw_events)
GROUP BY event_id
HAVING count(*) > 1
