SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY happened_at, kind_order, source_partition, source_id) AS position,
       happened_at, ['event', 'alert', 'intervention', 'approval', 'outcome'][kind_order] AS kind,
       label, source_partition, source_id
FROM (
  SELECT customer_id, event_ts AS happened_at, 1 AS kind_order, event_type AS label,
         "partition" AS source_partition, "offset" AS source_id
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, "partition", "offset") AS copy
        FROM parsed_events WHERE reject_reason IS NULL)
  WHERE event_id IS NULL OR copy = 1
  UNION ALL SELECT customer_id, created_at, 2, alert_type, NULL, id FROM alerts
  UNION ALL SELECT al.customer_id, i.created_at, 3, i.approved_by, NULL, i.id FROM interventions i JOIN alerts al ON i.alert_id = al.id
  UNION ALL SELECT al.customer_id, i.approved_at, 4, i.status, NULL, i.id FROM interventions i JOIN alerts al ON i.alert_id = al.id
  UNION ALL SELECT al.customer_id, i.outcome_at, 5, i.outcome, NULL, i.id FROM interventions i JOIN alerts al ON i.alert_id = al.id
)
WHERE happened_at IS NOT NULL AND customer_id IN (SELECT id FROM accounts)
