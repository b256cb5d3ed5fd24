-- uses: contributions, calendar_months
WITH seen AS (
    SELECT m.month, c.user_id, date_diff('month', c.month, m.month) AS age,
           c.ingested_at < m.month + INTERVAL 1 MONTH AS in_time
    FROM calendar_months m JOIN contributions c ON c.month <= m.month
),
ages AS (
    SELECT month, user_id, list(DISTINCT age) AS ages_now,
           coalesce(list(DISTINCT age) FILTER (in_time), []) AS ages_then
    FROM seen GROUP BY ALL
)
SELECT month AS activity_month,
       count(*) FILTER (0 IN ages_then) AS active_then,
       count(*) FILTER (0 IN ages_now) AS active_now,
       count(*) FILTER (ages_then = [0]) AS new_then,
       count(*) FILTER (ages_now = [0]) AS new_now,
       count(*) FILTER (1 IN ages_then AND 0 NOT IN ages_then) AS churned_then,
       count(*) FILTER (1 IN ages_now AND 0 NOT IN ages_now) AS churned_now,
       active_then <> active_now OR new_then <> new_now OR churned_then <> churned_now AS restated
FROM ages
GROUP BY month
