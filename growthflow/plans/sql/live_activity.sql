SELECT window_start, window_end, CAST(total_events AS BIGINT) AS total_events,
       CAST(unique_active_users AS BIGINT) AS unique_active_users
FROM stored_windows
QUALIFY window_start > max(window_start) OVER () - INTERVAL 24 HOUR
