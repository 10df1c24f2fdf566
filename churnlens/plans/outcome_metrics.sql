WITH h AS (
  SELECT date_trunc('month', i.created_at) AS month, al.customer_id, a.mrr, i.outcome,
         (epoch_us(i.approved_at) - epoch_us(al.created_at)) / 3600000000.0 AS hours
  FROM interventions i
  JOIN alerts al ON i.alert_id = al.id
  JOIN accounts a ON al.customer_id = a.id
), m AS (
  SELECT month,
         CASE WHEN count(*) FILTER (WHERE outcome IN ('retained', 'churned', 'no_response')) > 0
              THEN count(*) FILTER (WHERE outcome = 'retained') * 1.0
                   / count(*) FILTER (WHERE outcome IN ('retained', 'churned', 'no_response')) END AS retention_rate,
         avg(hours) AS mean_response_hours
  FROM h GROUP BY month
), p AS (
  SELECT month, CAST(sum(mrr) AS DECIMAL(20, 2)) AS mrr_protected
  FROM (SELECT DISTINCT month, customer_id, mrr FROM h WHERE outcome = 'retained') GROUP BY month
)
SELECT m.month, m.retention_rate, m.mean_response_hours,
       CAST(coalesce(p.mrr_protected, 0) AS DECIMAL(20, 2)) AS mrr_protected,
       lag(m.retention_rate) OVER (ORDER BY m.month) AS prev_retention_rate
FROM m LEFT JOIN p ON m.month = p.month
