SELECT id, upper(severity) AS severity_label,
       array_to_string(list_transform(string_split(plan, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS plan_label,
       format('{:,.2f}', mrr) AS mrr_text,
       CASE alert_type WHEN 'incident' THEN 'Incident' WHEN 'support' THEN 'Support Load'
            WHEN 'silent_churn' THEN 'Silent Churn'
            ELSE array_to_string(list_transform(string_split(replace(alert_type, '_', ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS type_label
FROM (
  SELECT al.id, al.severity, a.plan, a.mrr, al.alert_type,
         CASE WHEN a.mrr + 1 > 0 THEN al.risk_score * ln(a.mrr + 1) END AS priority_score
  FROM alerts al JOIN accounts a ON al.customer_id = a.id
  WHERE al.status = 'open'
  ORDER BY priority_score DESC NULLS LAST, al.id
  LIMIT 100
)
