-- uses: feed_elements
WITH pages AS (
    SELECT poll_id, polled_repo, polled_at, list(DISTINCT event_id) AS ids
    FROM feed_elements WHERE event_id IS NOT NULL GROUP BY ALL
)
SELECT poll_id, polled_repo, lag(poll_id) OVER fetched AS previous_poll_id,
       lag(polled_at) OVER fetched AS gap_start, polled_at AS gap_end, len(ids) AS page_ids
FROM pages
WINDOW fetched AS (PARTITION BY polled_repo ORDER BY polled_at, poll_id)
QUALIFY NOT list_has_any(ids, lag(ids) OVER fetched)
