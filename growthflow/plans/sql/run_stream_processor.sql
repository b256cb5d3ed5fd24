-- uses: first_deliveries, stream_window_exact_users
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       coalesce(n, 0) AS stored_events, total_events
FROM (
    SELECT time_bucket(INTERVAL 10 MINUTE, event_created_at) AS window_start, count(*) AS n
    FROM first_deliveries GROUP BY 1
)
FULL JOIN stream_window_exact_users USING (window_start)
