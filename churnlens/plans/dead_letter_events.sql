SELECT CAST(('0x' || substr(md5('buffer' || chr(1) || CAST(attempt_id AS VARCHAR)), 1, 15)) AS BIGINT) AS id,
       attempt_id, customer_id, event_json, attempted_at AS buffered_at, 0 AS attempts,
       'pending' AS status, error AS last_error
FROM send_attempts WHERE buffer_id IS NULL AND delivered = false
