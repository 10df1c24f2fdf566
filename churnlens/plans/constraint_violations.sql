SELECT DISTINCT * FROM (
  SELECT 'accounts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'null_id' AS rule FROM accounts WHERE id IS NULL
  UNION ALL SELECT 'accounts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'null_name' AS rule FROM accounts WHERE name IS NULL
  UNION ALL SELECT 'accounts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'null_mrr' AS rule FROM accounts WHERE mrr IS NULL
  UNION ALL SELECT 'accounts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'null_plan' AS rule FROM accounts WHERE plan IS NULL
  UNION ALL SELECT 'accounts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'null_created_at' AS rule FROM accounts WHERE created_at IS NULL
  UNION ALL SELECT 'accounts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'length_id' AS rule FROM accounts WHERE length(id) > 20
  UNION ALL SELECT 'accounts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'length_name' AS rule FROM accounts WHERE length(name) > 100
  UNION ALL SELECT 'accounts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'length_plan' AS rule FROM accounts WHERE length(plan) > 20
  UNION ALL SELECT 'accounts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'length_industry' AS rule FROM accounts WHERE length(industry) > 50
  UNION ALL SELECT 'accounts', CAST(id AS VARCHAR), 'duplicate_id' FROM accounts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'alerts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'null_id' AS rule FROM alerts WHERE id IS NULL
  UNION ALL SELECT 'alerts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'null_customer_id' AS rule FROM alerts WHERE customer_id IS NULL
  UNION ALL SELECT 'alerts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'null_alert_type' AS rule FROM alerts WHERE alert_type IS NULL
  UNION ALL SELECT 'alerts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'null_severity' AS rule FROM alerts WHERE severity IS NULL
  UNION ALL SELECT 'alerts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'null_risk_score' AS rule FROM alerts WHERE risk_score IS NULL
  UNION ALL SELECT 'alerts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'null_status' AS rule FROM alerts WHERE status IS NULL
  UNION ALL SELECT 'alerts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'null_created_at' AS rule FROM alerts WHERE created_at IS NULL
  UNION ALL SELECT 'alerts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'length_customer_id' AS rule FROM alerts WHERE length(customer_id) > 20
  UNION ALL SELECT 'alerts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'length_alert_type' AS rule FROM alerts WHERE length(alert_type) > 30
  UNION ALL SELECT 'alerts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'length_severity' AS rule FROM alerts WHERE length(severity) > 20
  UNION ALL SELECT 'alerts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'length_status' AS rule FROM alerts WHERE length(status) > 20
  UNION ALL SELECT 'alerts', CAST(id AS VARCHAR), 'duplicate_id' FROM alerts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'interventions' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'null_id' AS rule FROM interventions WHERE id IS NULL
  UNION ALL SELECT 'interventions' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'null_alert_id' AS rule FROM interventions WHERE alert_id IS NULL
  UNION ALL SELECT 'interventions' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'null_action' AS rule FROM interventions WHERE action IS NULL
  UNION ALL SELECT 'interventions' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'null_approved_by' AS rule FROM interventions WHERE approved_by IS NULL
  UNION ALL SELECT 'interventions' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'null_status' AS rule FROM interventions WHERE status IS NULL
  UNION ALL SELECT 'interventions' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'null_created_at' AS rule FROM interventions WHERE created_at IS NULL
  UNION ALL SELECT 'interventions' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'length_approved_by' AS rule FROM interventions WHERE length(approved_by) > 50
  UNION ALL SELECT 'interventions' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'length_status' AS rule FROM interventions WHERE length(status) > 20
  UNION ALL SELECT 'interventions' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'length_outcome' AS rule FROM interventions WHERE length(outcome) > 30
  UNION ALL SELECT 'interventions', CAST(id AS VARCHAR), 'duplicate_id' FROM interventions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'alerts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'range_risk_score' AS rule FROM alerts WHERE NOT (risk_score BETWEEN 0 AND 100)
  UNION ALL SELECT 'alerts' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'missing_parent' AS rule FROM alerts WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
  UNION ALL SELECT 'interventions' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS row_key, 'missing_parent' AS rule FROM interventions WHERE alert_id IS NOT NULL AND alert_id NOT IN (SELECT id FROM alerts WHERE id IS NOT NULL)
)
