-- uses: contributions, contribution_messages
-- An offset of minus infinity stands for the time before the first message.
WITH known AS (
    SELECT user_id, month, min(since) AS since
    FROM (SELECT user_id, month, CAST('-infinity' AS DOUBLE) AS since FROM contributions
          UNION ALL
          SELECT actor_login, CAST(date_trunc('month', event_created_at) AS DATE), msg_offset
          FROM contribution_messages)
    GROUP BY user_id, month
), clock AS (
    SELECT max(ingested_at) AS time, CAST('-infinity' AS DOUBLE) AS since FROM raw_events
    UNION ALL
    SELECT appended_at, msg_offset FROM event_messages
), closed AS (
    SELECT month, min(since) AS since
    FROM (SELECT DISTINCT CAST(month + INTERVAL 1 MONTH AS DATE) AS month FROM known)
    JOIN clock ON time >= month + INTERVAL 1 MONTH + INTERVAL 10 MINUTE
    GROUP BY month
), standings AS (
    SELECT earlier.user_id, closed.month AS activity_month,
           greatest(earlier.since, closed.since) AS began, later.since AS ended
    FROM known earlier
    JOIN closed ON closed.month = earlier.month + INTERVAL 1 MONTH
    LEFT JOIN known later ON later.user_id = earlier.user_id AND later.month = closed.month
    WHERE ended IS NULL OR began < ended
)
SELECT user_id, activity_month, 'churned' AS notice, CAST(began AS BIGINT) AS msg_offset
FROM standings WHERE isfinite(began)
UNION ALL
SELECT user_id, activity_month, 'withdrawn', CAST(ended AS BIGINT)
FROM standings WHERE ended IS NOT NULL
