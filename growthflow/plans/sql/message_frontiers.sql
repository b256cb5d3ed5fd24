-- The timed messages, each with the greatest event time of all earlier batches.
-- uses: timed_messages
SELECT *, max(event_created_at) OVER (
    ORDER BY batch_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
) AS frontier
FROM timed_messages
