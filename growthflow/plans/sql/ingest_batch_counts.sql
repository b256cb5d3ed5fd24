-- uses: decoded_messages
WITH outcomes AS (
    SELECT time_bucket(INTERVAL 30 SECOND, appended_at) AS batch_start,
           CASE WHEN NOT is_valid THEN 'rejected'
                WHEN event_id IN (SELECT event_id FROM raw_events) THEN 'duplicate'
                WHEN row_number() OVER (
                    PARTITION BY is_valid, event_id ORDER BY batch_start, msg_offset) > 1
                    THEN 'duplicate'
                ELSE 'inserted'
           END AS outcome
    FROM decoded_messages
)
SELECT batch_start, count(*) AS received,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'duplicate') AS duplicates,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       CAST((SELECT count(*) FROM raw_events) + sum(inserted) OVER (ORDER BY batch_start) AS BIGINT)
           AS table_rows
FROM outcomes
GROUP BY batch_start
