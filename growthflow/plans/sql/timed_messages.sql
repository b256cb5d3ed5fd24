-- The messages that live windows count, with their batch and their window.
-- uses: decoded_messages
SELECT *, time_bucket(INTERVAL 30 SECOND, appended_at) AS batch_start,
       time_bucket(INTERVAL 10 MINUTE, event_created_at) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end
FROM decoded_messages
WHERE event_created_at IS NOT NULL
