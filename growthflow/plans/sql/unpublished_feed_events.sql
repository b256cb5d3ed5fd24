-- uses: feed_elements, valid_messages
SELECT event_id, min(polled_at) AS first_seen, count(DISTINCT poll_id) AS pages,
       if(min(polled_at) < (SELECT max(appended_at) FROM event_messages), 'lost', 'pending')
           AS state
FROM feed_elements
ANTI JOIN valid_messages USING (event_id)
ANTI JOIN raw_events USING (event_id)
WHERE usable
GROUP BY event_id
