WITH s AS (
  SELECT alert_id, rank, doc_id FROM (
    SELECT q.alert_id, d.id AS doc_id,
           row_number() OVER (PARTITION BY q.alert_id
                              ORDER BY list_cosine_similarity(CAST(q.embedding AS DOUBLE[]), CAST(d.embedding AS DOUBLE[])) DESC, d.id) AS rank
    FROM alert_vectors q, knowledge_docs d WHERE d.embedding IS NOT NULL
  ) WHERE rank <= 5
), c AS (
  SELECT s.alert_id, string_agg('[Playbook: ' || k.category || ']' || chr(10) || k.content, chr(10) || chr(10) ORDER BY s.rank) AS context
  FROM s JOIN knowledge_docs k ON k.id = s.doc_id GROUP BY s.alert_id
)
SELECT q.alert_id, coalesce(c.context, 'No specific playbooks found — use general best practices.') AS context
FROM alert_vectors q LEFT JOIN c ON c.alert_id = q.alert_id
