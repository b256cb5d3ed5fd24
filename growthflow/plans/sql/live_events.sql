-- The stored events that are not history placeholders.
SELECT * FROM raw_events WHERE NOT starts_with(event_id, 'bf_')
