SELECT "partition", "offset", customer_id, event_ts, open_hours, severity
FROM parsed_events
WHERE reject_reason IS NULL AND event_type = 'support_ticket' AND severity IN ('high', 'critical') AND open_hours >= 24
