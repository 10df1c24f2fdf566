SELECT "partition", "offset", customer_id, event_ts, error_type
FROM parsed_events WHERE reject_reason IS NULL AND event_type = 'error' AND severity = 'critical'
