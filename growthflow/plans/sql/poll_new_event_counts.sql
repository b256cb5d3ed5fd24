-- uses: feed_pages, feed_elements, publish_feed_events
SELECT poll_id, polled_repo,
       CASE WHEN page IS NOT NULL THEN 'page' WHEN status_code = 304 THEN 'not_modified'
            ELSE 'failed' END AS outcome,
       coalesce(len(page), 0) AS elements,
       (SELECT count(*) FROM feed_elements e WHERE usable AND e.poll_id = p.poll_id)
           AS usable_elements,
       (SELECT count(*) FROM publish_feed_events e WHERE e.poll_id = p.poll_id) AS new_events,
       rate_limit_remaining
FROM feed_pages p
