WITH o AS (
  SELECT intervention_id, value, acted_at FROM (
    SELECT intervention_id, CASE command WHEN 'reject' THEN 'rejected' ELSE outcome END AS value, acted_at,
           row_number() OVER (PARTITION BY intervention_id ORDER BY acted_at DESC, action_id DESC) AS rn
    FROM review_actions
    WHERE intervention_id IS NOT NULL
      AND (command = 'reject' OR (command = 'record_outcome' AND outcome IS NOT NULL))) WHERE rn = 1
), r AS (
  SELECT DISTINCT intervention_id FROM review_actions WHERE command = 'reject' AND intervention_id IS NOT NULL
)
SELECT i.id, i.alert_id, i.action, i.approved_by,
       CASE WHEN r.intervention_id IS NOT NULL THEN 'rejected' ELSE i.status END AS status,
       CASE WHEN o.intervention_id IS NOT NULL THEN o.value ELSE i.outcome END AS outcome,
       i.approved_at,
       CASE WHEN o.intervention_id IS NOT NULL THEN o.acted_at ELSE i.outcome_at END AS outcome_at
FROM interventions i
LEFT JOIN o ON o.intervention_id = i.id
LEFT JOIN r ON r.intervention_id = i.id
