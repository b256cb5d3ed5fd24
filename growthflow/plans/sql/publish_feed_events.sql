-- uses: feed_elements
SELECT event_id, event_type, actor_login, repo_name, event_created_at, poll_id,
       CAST(to_json(struct_pack(event_id, event_type, actor_login, repo_name, event_created_at))
           AS VARCHAR) AS value
FROM feed_elements
WHERE usable
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY poll_id, element_no) = 1
