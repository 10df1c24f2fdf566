SELECT "partition", "offset", event_id, customer_id, customer_name, mrr, plan, industry, event_type,
       severity, "timestamp", error_type, error_count, ticket_subject, open_hours,
       session_duration_min, features_used, event_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, "partition", "offset") AS copy
  FROM parsed_events WHERE reject_reason IS NULL
)
WHERE event_id IS NULL OR copy = 1
