-- uses: live_events
WITH days AS (
    SELECT CAST(ingested_at AS DATE) AS ingest_day, count(*) AS n,
           list_sort(list((epoch_us(ingested_at) - epoch_us(event_created_at)) / 1000000)) AS lags
    FROM live_events GROUP BY 1
)
SELECT ingest_day, n AS events, lags[(n + 1) // 2] AS median_lag,
       lags[(95 * n + 99) // 100] AS p95_lag, lags[n] AS max_lag,
       len([x FOR x IN lags IF x > 600]) AS over_ten_minutes,
       len([x FOR x IN lags IF x > 86400]) AS over_one_day
FROM days
