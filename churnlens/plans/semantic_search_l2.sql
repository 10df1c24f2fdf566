SELECT alert_id, CAST(rank AS INTEGER) AS rank, doc_id, category, 1 - distance AS similarity FROM (
  SELECT q.alert_id, d.id AS doc_id, d.category,
         list_distance(CAST(q.embedding AS DOUBLE[]), CAST(d.embedding AS DOUBLE[])) AS distance,
         row_number() OVER (PARTITION BY q.alert_id
                            ORDER BY list_distance(CAST(q.embedding AS DOUBLE[]), CAST(d.embedding AS DOUBLE[])), d.id) AS rank
  FROM alert_vectors q, knowledge_docs d
  WHERE d.embedding IS NOT NULL
) WHERE rank <= 5
