SELECT customer_id, events, name_mismatches, mrr_mismatches, plan_mismatches
FROM (
  SELECT e.customer_id, count(*) AS events,
         count(*) FILTER (WHERE e.customer_name IS DISTINCT FROM a.name) AS name_mismatches,
         count(*) FILTER (WHERE round(e.mrr, 2) IS DISTINCT FROM CAST(a.mrr AS DOUBLE)) AS mrr_mismatches,
         count(*) FILTER (WHERE e.plan IS DISTINCT FROM a.plan) AS plan_mismatches
  FROM parsed_events e JOIN accounts a ON e.customer_id = a.id
  WHERE e.reject_reason IS NULL
  GROUP BY e.customer_id
)
WHERE name_mismatches + mrr_mismatches + plan_mismatches > 0
