SELECT al.id, al.customer_id, al.severity,
       CASE WHEN a.mrr + 1 > 0 THEN al.risk_score * ln(a.mrr + 1) END AS priority_score
FROM alerts al JOIN accounts a ON al.customer_id = a.id
WHERE al.status = 'open'
  AND NOT EXISTS (SELECT 1 FROM interventions i WHERE i.alert_id = al.id)
