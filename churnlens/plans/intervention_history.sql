SELECT i.id, i.alert_id, al.customer_id, a.name AS customer_name, a.mrr, al.alert_type, al.severity,
       i.status, i.outcome, al.created_at AS alert_created_at, i.approved_at, i.outcome_at, i.created_at
FROM interventions i
JOIN alerts al ON i.alert_id = al.id
JOIN accounts a ON al.customer_id = a.id
