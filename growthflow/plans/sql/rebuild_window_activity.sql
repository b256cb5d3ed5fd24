-- uses: live_events
SELECT time_bucket(INTERVAL 10 MINUTE, event_created_at) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS total_events, count(DISTINCT actor_login) AS unique_active_users
FROM live_events
GROUP BY 1
