SELECT s.customer_id, a.mrr, s.open_incident, s.open_support, s.open_silent_churn, s.max_risk_score,
       CASE WHEN a.mrr + 1 > 0 THEN s.max_risk_score * ln(a.mrr + 1) END AS priority_score
FROM (
  SELECT customer_id,
         count(*) FILTER (WHERE alert_type = 'incident') AS open_incident,
         count(*) FILTER (WHERE alert_type = 'support') AS open_support,
         count(*) FILTER (WHERE alert_type = 'silent_churn') AS open_silent_churn,
         max(risk_score) AS max_risk_score
  FROM alerts WHERE status = 'open' GROUP BY customer_id
) s JOIN accounts a ON s.customer_id = a.id
