-- uses: contributions
SELECT CAST(date_trunc('month', e.event_created_at) AS DATE) AS activity_month, e.event_type,
       count(*) AS events,
       count(*) FILTER (contains(lower(e.actor_login), '[bot]')) AS bot_events,
       count(*) - bot_events - count(c.user_id) AS unlisted_events,
       count(c.user_id) AS contributions,
       count(DISTINCT c.user_id) AS contributors
FROM raw_events e LEFT JOIN contributions c USING (event_id)
GROUP BY 1, 2
