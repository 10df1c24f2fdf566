WITH n AS (
  SELECT id, regexp_replace(regexp_replace(content, '^[\s\x0b]+|[\s\x0b]+$', '', 'g'), '[\s\x0b]+', ' ', 'g') AS k
  FROM knowledge_docs
), g AS (
  SELECT k, min(id) AS kept_id FROM n GROUP BY k HAVING count(*) > 1
)
SELECT n.id, g.kept_id FROM n JOIN g ON n.k = g.k WHERE n.id <> g.kept_id
