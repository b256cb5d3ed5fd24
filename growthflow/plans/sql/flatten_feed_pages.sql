-- uses: feed_elements
SELECT * EXCLUDE (polled_repo, polled_at, usable) FROM feed_elements
