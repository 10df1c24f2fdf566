WITH a AS (
  SELECT intervention_id, actor, acted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY intervention_id ORDER BY acted_at DESC, action_id DESC) AS rn
    FROM review_actions WHERE command = 'approve' AND intervention_id IS NOT NULL) WHERE rn = 1
), e AS (
  SELECT intervention_id, edited_action FROM (
    SELECT *, row_number() OVER (PARTITION BY intervention_id ORDER BY acted_at DESC, action_id DESC) AS rn
    FROM review_actions WHERE command = 'approve' AND intervention_id IS NOT NULL AND edited_action IS NOT NULL) WHERE rn = 1
)
SELECT i.id, i.alert_id,
       CASE WHEN e.intervention_id IS NOT NULL THEN e.edited_action ELSE i.action END AS action,
       CASE WHEN a.intervention_id IS NOT NULL THEN a.actor ELSE i.approved_by END AS approved_by,
       CASE WHEN a.intervention_id IS NOT NULL THEN 'approved' ELSE i.status END AS status,
       i.outcome,
       CASE WHEN a.intervention_id IS NOT NULL THEN a.acted_at ELSE i.approved_at END AS approved_at,
       i.outcome_at
FROM interventions i
LEFT JOIN a ON a.intervention_id = i.id
LEFT JOIN e ON e.intervention_id = i.id
