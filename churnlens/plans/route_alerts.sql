SELECT al.id, al.severity,
       CASE WHEN al.severity IN ('low', 'medium') THEN 'auto_outreach'
            WHEN al.severity IN ('high', 'critical') THEN 'reviewed' END AS tier
FROM alerts al JOIN accounts a ON al.customer_id = a.id
WHERE al.status = 'open'
