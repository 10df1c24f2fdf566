SELECT (SELECT CAST(coalesce(sum(mrr), 0) AS DECIMAL(20, 2)) FROM accounts a
        WHERE EXISTS (SELECT 1 FROM alerts al WHERE al.status = 'open' AND al.customer_id = a.id)) AS mrr_at_risk,
       (SELECT count(*) FROM alerts WHERE status = 'open' AND severity = 'critical') AS critical_open,
       (SELECT count(*) FROM alerts WHERE status = 'open' AND severity = 'high') AS high_open,
       (SELECT count(*) FROM alerts WHERE status = 'open') AS total_open,
       (SELECT count(*) FROM interventions i JOIN alerts al ON i.alert_id = al.id
          JOIN accounts a ON al.customer_id = a.id WHERE i.status = 'pending') AS pending_reviews
