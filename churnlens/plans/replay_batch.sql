SELECT CAST(row_number() OVER (ORDER BY TRY_CAST(buffered_at AS TIMESTAMP) NULLS LAST, id) AS INTEGER) AS position,
       id, customer_id, event_json, attempts
FROM undelivered_events
WHERE status = 'pending' AND coalesce(attempts, 0) < 20
ORDER BY position LIMIT 200
