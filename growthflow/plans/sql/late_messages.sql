-- uses: message_frontiers
SELECT msg_offset, event_id, actor_login, event_created_at, window_start,
       frontier - INTERVAL 10 MINUTE AS watermark
FROM message_frontiers
WHERE window_end <= watermark
