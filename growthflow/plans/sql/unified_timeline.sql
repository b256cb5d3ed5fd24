-- uses: first_deliveries, placeholder_events
SELECT * FROM (
    SELECT * EXCLUDE (ingested_at), 'stored' AS origin FROM raw_events
    UNION ALL SELECT *, 'message' FROM first_deliveries
    UNION ALL SELECT *, 'history' FROM placeholder_events
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id ORDER BY list_position(['stored', 'message', 'history'], origin))
