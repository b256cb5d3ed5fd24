-- uses: live_events
WITH silences AS (
    SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS outage_start, ingested_at AS outage_end
    FROM live_events
    QUALIFY outage_end > outage_start + INTERVAL 1 HOUR
)
SELECT outage_start, outage_end, count(*) AS held_events,
       count(DISTINCT actor_login) AS held_logins,
       count(*) FILTER (event_created_at < date_trunc('month', outage_end)) AS held_past_month_end
FROM silences
JOIN live_events
  ON event_created_at > outage_start AND event_created_at < outage_end - INTERVAL 10 MINUTE
WHERE ingested_at >= outage_end
GROUP BY outage_start, outage_end
HAVING count(*) >= 3
