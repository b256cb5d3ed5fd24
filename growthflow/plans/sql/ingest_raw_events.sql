-- uses: first_deliveries
SELECT * EXCLUDE (ingested_at), false AS is_new FROM raw_events
UNION ALL
SELECT *, true FROM first_deliveries ANTI JOIN raw_events USING (event_id)
