SELECT month, count(*) FILTER (outcome = 'retained') AS retained_customers,
       count(*) FILTER (outcome = 'churned') AS churned_customers,
       CAST(coalesce(sum(revenue) FILTER (outcome = 'retained'), 0) AS DECIMAL(20, 2)) AS mrr_retained,
       CAST(coalesce(sum(revenue) FILTER (outcome = 'churned'), 0) AS DECIMAL(20, 2)) AS mrr_lost
FROM (
  SELECT date_trunc('month', i.outcome_at) AS month, i.outcome,
         coalesce((SELECT c.mrr FROM account_changes c
                   WHERE c.customer_id = a.customer_id AND c.changed_at <= i.outcome_at
                     AND c.name IS NOT NULL AND c.mrr IS NOT NULL AND c.plan IS NOT NULL
                   ORDER BY c.changed_at DESC, c.change_id DESC LIMIT 1),
                  (SELECT mrr FROM accounts WHERE id = a.customer_id), 0) AS revenue
  FROM interventions i JOIN alerts a ON a.id = i.alert_id
  WHERE i.outcome IN ('retained', 'churned') AND i.outcome_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.customer_id, date_trunc('month', i.outcome_at)
                             ORDER BY i.outcome_at DESC, i.id DESC) = 1
)
GROUP BY month
