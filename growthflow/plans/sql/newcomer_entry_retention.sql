-- uses: contributions
WITH newcomers AS (
    SELECT min(month) AS cohort_month, list(DISTINCT month) AS months,
           first(if(starts_with(event_id, 'bf_'), '', event_type)
                 ORDER BY event_created_at, NOT starts_with(event_id, 'bf_'), event_type)
               AS entry_type
    FROM contributions GROUP BY user_id
)
SELECT cohort_month, entry_type, count(*) AS newcomers,
       if(newest, NULL, count(*) FILTER (CAST(cohort_month + INTERVAL 1 MONTH AS DATE) IN months))
           AS retained,
       if(newest, NULL, count(*) FILTER (len(months) > 1)) AS ever_returned,
       retained / count(*) AS retention
FROM (SELECT *, cohort_month = (SELECT max(month) FROM contributions) AS newest FROM newcomers)
WHERE entry_type <> ''
GROUP BY cohort_month, entry_type, newest
