-- uses: feed_pages
SELECT poll_id, polled_repo, polled_at, CAST(position - 1 AS INTEGER) AS element_no,
       element ->> '$.id' AS event_id, element ->> '$.type' AS event_type,
       element ->> '$.actor.login' AS actor_login, element ->> '$.repo.name' AS repo_name,
       element ->> '$.created_at' AS event_created_at,
       (event_id || event_type || actor_login || repo_name || event_created_at) IS NOT NULL
           AS usable
FROM (
    SELECT poll_id, polled_repo, polled_at, unnest(page) AS element,
           generate_subscripts(page, 1) AS position
    FROM feed_pages
)
