WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM account_changes WHERE name IS NOT NULL AND mrr IS NOT NULL AND plan IS NOT NULL
  ) WHERE rn = 1
)
SELECT coalesce(a.id, w.customer_id) AS id,
       CASE WHEN w.customer_id IS NOT NULL THEN w.name ELSE a.name END AS name,
       CASE WHEN w.customer_id IS NOT NULL THEN w.mrr ELSE a.mrr END AS mrr,
       CASE WHEN w.customer_id IS NOT NULL THEN w.plan ELSE a.plan END AS plan,
       CASE WHEN w.customer_id IS NOT NULL THEN w.industry ELSE a.industry END AS industry,
       CASE WHEN a.id IS NOT NULL THEN a.created_at ELSE TIMESTAMPTZ '2026-11-01 00:00:00+00' END AS created_at,
       a.updated_at AS updated_at
FROM accounts a FULL OUTER JOIN w ON a.id = w.customer_id
