SELECT a.id AS customer_id, l.last_event_ts
FROM accounts a
LEFT JOIN (
  SELECT customer_id, max(event_ts) AS last_event_ts FROM parsed_events
  WHERE reject_reason IS NULL AND event_ts < TIMESTAMPTZ '2026-11-01 00:00:00+00'
  GROUP BY customer_id
) l ON l.customer_id = a.id
WHERE l.last_event_ts IS NULL OR l.last_event_ts <= TIMESTAMPTZ '2026-10-25 00:00:00+00'
