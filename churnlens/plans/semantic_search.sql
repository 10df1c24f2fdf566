SELECT alert_id, CAST(rank AS INTEGER) AS rank, doc_id, category, similarity FROM (
  SELECT q.alert_id, d.id AS doc_id, d.category,
         list_cosine_similarity(CAST(q.embedding AS DOUBLE[]), CAST(d.embedding AS DOUBLE[])) AS similarity,
         row_number() OVER (PARTITION BY q.alert_id
                            ORDER BY list_cosine_similarity(CAST(q.embedding AS DOUBLE[]), CAST(d.embedding AS DOUBLE[])) DESC, d.id) AS rank
  FROM alert_vectors q, knowledge_docs d
  WHERE d.embedding IS NOT NULL
) WHERE rank <= 5
