-- uses: rebuild_window_activity
WITH baselines AS (
    SELECT w.window_start, w.total_events, w.unique_active_users,
           coalesce(sum(b.total_events), 0) AS total,
           144 * coalesce(sum(b.total_events * b.total_events), 0) - total * total AS spread
    FROM rebuild_window_activity w
    LEFT JOIN rebuild_window_activity b
      ON b.window_start >= w.window_start - INTERVAL 24 HOUR AND b.window_start < w.window_start
    GROUP BY 1, 2, 3
)
SELECT window_start, total_events, unique_active_users,
       total / 144 AS baseline_mean, sqrt(spread) / 144 AS baseline_sd
FROM baselines
WHERE window_start >= (SELECT min(window_start) FROM baselines) + INTERVAL 24 HOUR
  AND total_events >= 5 AND 144 * total_events - total > 3 * sqrt(spread)
