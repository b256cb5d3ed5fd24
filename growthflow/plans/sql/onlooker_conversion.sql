-- uses: contributions
SELECT CAST(date_trunc('month', looked) AS DATE) AS look_month, count(*) AS onlookers,
       count(contributed) AS converted,
       count(*) FILTER (contributed <= looked + INTERVAL 720 HOUR) AS converted_30_days,
       converted / onlookers AS conversion_rate
FROM (
    SELECT actor_login AS user_id, min(event_created_at) AS looked FROM raw_events
    WHERE event_type IN ('WatchEvent', 'ForkEvent') AND NOT contains(lower(actor_login), '[bot]')
    GROUP BY ALL
)
LEFT JOIN (
    SELECT user_id, min(event_created_at) AS contributed FROM contributions GROUP BY ALL
) USING (user_id)
WHERE contributed IS NULL OR looked < contributed
GROUP BY 1
