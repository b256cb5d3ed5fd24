-- uses: checked_history
SELECT DISTINCT
       'bf_' || left(sha1('backfill-' || user_id || '-' || activity_month), 16) AS event_id,
       'PushEvent' AS event_type, user_id AS actor_login, 'vantorel/quillmesh' AS repo_name,
       CAST(try_cast(activity_month AS DATE) AS TIMESTAMP) AS event_created_at
FROM checked_history
WHERE reason IS NULL
