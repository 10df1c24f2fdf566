SELECT i.id, substring(coalesce(i.ai_reasoning, ''), 1, 500) || '...' AS reasoning_preview,
       substring(i.action, 1, 80) || '...' AS action_preview
FROM interventions i
JOIN alerts al ON i.alert_id = al.id
JOIN accounts a ON al.customer_id = a.id
WHERE i.status = 'pending'
