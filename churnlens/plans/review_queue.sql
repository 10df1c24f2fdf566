SELECT CAST(row_number() OVER (ORDER BY i.created_at DESC, i.id) AS INTEGER) AS position,
       i.id, i.alert_id, i.action, i.ai_reasoning, i.approved_by, i.created_at,
       al.alert_type, al.severity, al.risk_score, a.name AS customer_name, a.mrr
FROM interventions i
JOIN alerts al ON i.alert_id = al.id
JOIN accounts a ON al.customer_id = a.id
WHERE i.status = 'pending'
