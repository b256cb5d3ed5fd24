-- uses: valid_messages
SELECT event_id, event_type, actor_login, repo_name, event_created_at
FROM valid_messages
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY event_id)
