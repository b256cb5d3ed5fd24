-- uses: contributions, placeholder_events
WITH history AS (
    SELECT event_id, actor_login AS user_id,
           CAST(date_trunc('month', event_created_at) AS DATE) AS month
    FROM placeholder_events WHERE NOT contains(lower(actor_login), '[bot]')
),
sides AS (
    SELECT 'history' AS side, user_id, month FROM history
    UNION SELECT 'table', user_id, month FROM history ANTI JOIN raw_events USING (event_id)
    UNION SELECT 'table', user_id, month FROM contributions
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE)
               AS activity_month
    FROM history
),
seen AS (
    SELECT activity_month, side, user_id, list(date_diff('month', month, activity_month)) AS ages
    FROM calendar JOIN sides ON month <= activity_month GROUP BY ALL
)
SELECT activity_month,
       count(*) FILTER (side = 'history' AND 0 IN ages) AS history_active,
       count(*) FILTER (side = 'table' AND 0 IN ages) AS table_active,
       count(*) FILTER (side = 'history' AND ages = [0]) AS history_new,
       count(*) FILTER (side = 'table' AND ages = [0]) AS table_new,
       count(*) FILTER (side = 'history' AND 1 IN ages AND 0 NOT IN ages) AS history_churned,
       count(*) FILTER (side = 'table' AND 1 IN ages AND 0 NOT IN ages) AS table_churned,
       history_active = table_active AND history_new = table_new
           AND history_churned = table_churned AS matches
FROM seen
GROUP BY activity_month
