-- uses: timed_messages
SELECT window_start, window_end, count(*) AS total_events,
       count(DISTINCT actor_login) AS unique_active_users
FROM timed_messages
WHERE window_end <= (SELECT max(event_created_at) FROM timed_messages) - INTERVAL 10 MINUTE
GROUP BY ALL
