-- uses: rebuild_window_activity
SELECT window_start, window_end,
       coalesce(r.total_events, s.total_events) AS total_events,
       coalesce(r.unique_active_users, s.unique_active_users) AS unique_active_users,
       CAST(s.total_events AS BIGINT) AS previous_total,
       CASE WHEN s.total_events IS NULL THEN 'inserted'
            WHEN r.total_events IS NULL THEN 'kept'
            WHEN r.total_events = s.total_events AND r.unique_active_users = s.unique_active_users
                THEN 'confirmed'
            ELSE 'updated'
       END AS action
FROM stored_windows s FULL JOIN rebuild_window_activity r USING (window_start, window_end)
WHERE window_start <= (SELECT max(window_start) FROM stored_windows)
