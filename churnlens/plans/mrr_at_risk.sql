SELECT CAST(coalesce(sum(mrr), 0) AS DECIMAL(20, 2)) AS mrr_at_risk,
       CAST(coalesce(sum(DISTINCT mrr), 0) AS DECIMAL(20, 2)) AS mrr_at_risk_distinct_values
FROM accounts a
WHERE EXISTS (SELECT 1 FROM alerts al WHERE al.status = 'open' AND al.customer_id = a.id)
