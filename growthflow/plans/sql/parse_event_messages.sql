-- uses: decoded_messages
SELECT msg_offset, event_id, event_type, actor_login, repo_name, event_created_at
FROM decoded_messages
