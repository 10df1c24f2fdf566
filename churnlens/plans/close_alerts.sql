SELECT al.id, CASE WHEN c.alert_id IS NOT NULL THEN 'closed' ELSE al.status END AS status,
       CASE WHEN c.alert_id IS NOT NULL THEN c.acted_at ELSE al.updated_at END AS updated_at
FROM alerts al
LEFT JOIN (SELECT alert_id, max(acted_at) AS acted_at FROM review_actions
           WHERE command = 'close_alert' AND alert_id IS NOT NULL GROUP BY alert_id) c ON c.alert_id = al.id
