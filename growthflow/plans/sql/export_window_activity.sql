SELECT CAST(1 AS BIGINT) AS line_no,
       'window_start,window_end,total_events,unique_active_users,computed_at' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY window_start, window_end),
       replace(
           concat_ws(',', strftime(window_start, '%Y-%m-%d %H:%M:%S.%f'),
                     strftime(window_end, '%Y-%m-%d %H:%M:%S.%f'),
                     total_events, unique_active_users,
                     strftime(computed_at, '%Y-%m-%d %H:%M:%S.%f')),
           '.000000', '')
FROM stored_windows
