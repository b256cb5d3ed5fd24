WITH dated AS (
    SELECT *, CAST(date_trunc('month', event_created_at) AS DATE) AS activity_month,
           starts_with(event_id, 'bf_') AS backfilled
    FROM raw_events
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(activity_month), max(activity_month), INTERVAL 1 MONTH))
               AS DATE) AS activity_month
    FROM dated
)
SELECT activity_month,
       count(*) FILTER (backfilled) AS backfilled_events,
       count(*) FILTER (NOT backfilled) AS live_events,
       count(DISTINCT CAST(event_created_at AS DATE)) FILTER (NOT backfilled) AS live_days,
       count(DISTINCT repo_name) AS repo_names
FROM calendar LEFT JOIN dated USING (activity_month)
GROUP BY activity_month
