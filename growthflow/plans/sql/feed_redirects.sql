-- uses: feed_elements
SELECT polled_repo, repo_name AS reported_name, count(DISTINCT event_id) AS events,
       min(polled_at) AS first_seen, max(polled_at) AS last_seen
FROM feed_elements
WHERE event_id IS NOT NULL AND repo_name <> polled_repo
GROUP BY ALL
