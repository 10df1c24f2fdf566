SELECT al.id, al.severity, al.alert_type, al.risk_score,
       CASE WHEN a.mrr + 1 > 0 THEN al.risk_score * ln(a.mrr + 1) END AS priority_score
FROM alerts al JOIN accounts a ON al.customer_id = a.id
WHERE al.status = 'open' AND al.severity IN ('critical', 'high')
  AND al.alert_type IN ('incident', 'support', 'silent_churn')
