SELECT count(*) AS total_open_alerts,
       count(*) FILTER (WHERE severity = 'critical') AS critical_alerts,
       count(*) FILTER (WHERE severity = 'high') AS high_alerts,
       count(*) FILTER (WHERE severity = 'medium') AS medium_alerts,
       count(*) FILTER (WHERE severity = 'low') AS low_alerts,
       count(*) FILTER (WHERE alert_type = 'silent_churn') AS silent_churn,
       count(*) FILTER (WHERE alert_type = 'incident') AS incidents,
       count(*) FILTER (WHERE alert_type = 'support') AS support_tickets
FROM alerts WHERE status = 'open'
