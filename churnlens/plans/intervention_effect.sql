WITH first_copies AS MATERIALIZED (
  SELECT customer_id, event_type, event_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, "partition", "offset") AS copy
        FROM parsed_events WHERE reject_reason IS NULL)
  WHERE event_id IS NULL OR copy = 1
)
SELECT i.id, al.customer_id, al.alert_type, i.outcome,
       (SELECT count(*) FROM first_copies e WHERE e.customer_id = al.customer_id
          AND e.event_type = CASE al.alert_type WHEN 'silent_churn' THEN 'login' WHEN 'incident' THEN 'error' ELSE 'support_ticket' END
          AND e.event_ts >= i.approved_at - INTERVAL 7 DAY AND e.event_ts < i.approved_at) AS events_before,
       (SELECT count(*) FROM first_copies e WHERE e.customer_id = al.customer_id
          AND e.event_type = CASE al.alert_type WHEN 'silent_churn' THEN 'login' WHEN 'incident' THEN 'error' ELSE 'support_ticket' END
          AND e.event_ts >= i.approved_at AND e.event_ts < i.approved_at + INTERVAL 7 DAY) AS events_after,
       i.approved_at - INTERVAL 7 DAY >= (SELECT min(event_ts) FROM first_copies)
         AND i.approved_at + INTERVAL 7 DAY <= (SELECT max(event_ts) FROM first_copies) AS covered
FROM interventions i JOIN alerts al ON i.alert_id = al.id JOIN accounts a ON al.customer_id = a.id
WHERE i.status IN ('approved', 'sent') AND i.approved_at IS NOT NULL
  AND al.alert_type IN ('silent_churn', 'incident', 'support')
