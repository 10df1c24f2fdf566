SELECT id,
       CASE WHEN d <> '' THEN least(CAST(d AS DOUBLE) / 100.0, 1.0) ELSE 0.75 END AS confidence
FROM (
  SELECT id, regexp_extract(coalesce(ai_reasoning, ''), '(?i)confidence[:\s\x0b]+(\d+)', 1) AS d
  FROM interventions
)
