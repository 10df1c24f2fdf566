WITH r AS (
  SELECT buffer_id,
         bool_or(delivered) AS any_delivered,
         count(*) FILTER (WHERE NOT delivered) AS failures,
         arg_max(error, [epoch_us(attempted_at), attempt_id]) FILTER (WHERE NOT delivered) AS last_failure
  FROM send_attempts WHERE buffer_id IS NOT NULL GROUP BY buffer_id
)
SELECT b.id,
       CASE WHEN coalesce(r.failures, 0) > 0 THEN CAST(coalesce(b.attempts, 0) + r.failures AS INTEGER) ELSE b.attempts END AS attempts,
       CASE WHEN coalesce(r.failures, 0) > 0 AND coalesce(b.attempts, 0) + r.failures >= 20 THEN 'failed_permanent' ELSE b.status END AS status,
       CASE WHEN coalesce(r.failures, 0) > 0 THEN r.last_failure ELSE b.last_error END AS last_error
FROM undelivered_events b LEFT JOIN r ON r.buffer_id = b.id
WHERE NOT coalesce(r.any_delivered, false)
