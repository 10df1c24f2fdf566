SELECT CAST(row_number() OVER (ORDER BY priority_score DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, customer_id, customer_name, mrr, alert_type, severity, risk_score, priority_score
FROM (
  SELECT al.id, al.customer_id, a.name AS customer_name, a.mrr, al.alert_type, al.severity, al.risk_score,
         CASE WHEN a.mrr + 1 > 0 THEN al.risk_score * ln(a.mrr + 1) END AS priority_score
  FROM alerts al JOIN accounts a ON al.customer_id = a.id
  WHERE al.status = 'open'
)
ORDER BY rank LIMIT 100
