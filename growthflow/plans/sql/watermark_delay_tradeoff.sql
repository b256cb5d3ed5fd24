-- uses: message_frontiers
SELECT delay_minutes, (SELECT count(*) FROM message_frontiers) AS messages,
       count(msg_offset) AS dropped_messages,
       count(msg_offset) / (SELECT nullif(count(*), 0) FROM message_frontiers) AS dropped_share,
       count(DISTINCT window_start) AS windows_affected
FROM (SELECT unnest([0, 10, 60, 360, 1440]) AS delay_minutes)
LEFT JOIN message_frontiers ON window_end + to_minutes(delay_minutes) <= frontier
GROUP BY delay_minutes
