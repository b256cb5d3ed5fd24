-- uses: feed_pages
SELECT date_trunc('hour', polled_at) AS hour_start, count(*) AS polls, count(page) AS pages,
       count(*) FILTER (status_code = 304) AS not_modified,
       count(*) FILTER (status_code = 200 AND page IS NULL) AS broken_pages,
       count(*) FILTER (status_code NOT IN (200, 304)) AS errors,
       count(*) FILTER (status_code IS NULL) AS timeouts,
       min(rate_limit_remaining) AS least_rate_limit_remaining
FROM feed_pages
GROUP BY 1
