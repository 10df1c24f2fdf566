-- Valid topic messages decoded under the fixed event schema, with the first failing check
-- for the others. Shared by the event-based SQL statements beside the jobs.
SELECT "partition", "offset", value, broker_ts, event_id, customer_id, customer_name, mrr, plan,
       industry, event_type, severity, "timestamp", error_type, error_count, ticket_subject,
       open_hours, session_duration_min, features_used, event_ts,
       CASE WHEN NOT json_ok THEN 'not_json'
            WHEN customer_id IS NULL OR customer_id = '' THEN 'no_customer'
            WHEN NOT has_type THEN 'no_event_type'
            WHEN event_ts IS NULL THEN 'bad_timestamp' END AS reject_reason
FROM (
  SELECT *,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST("timestamp" AS TIMESTAMPTZ) END AS event_ts
  FROM (
    SELECT "partition", "offset", value, broker_ts, json_ok,
           json_ok AND coalesce(json_type(s, '$.event_type'), 'NULL') <> 'NULL' AS has_type,
           CASE WHEN json_ok AND json_type(s, '$.event_id') = 'VARCHAR' THEN json_extract_string(s, '$.event_id') END AS event_id,
           CASE WHEN json_ok AND json_type(s, '$.customer_id') = 'VARCHAR' THEN json_extract_string(s, '$.customer_id') END AS customer_id,
           CASE WHEN json_ok AND json_type(s, '$.customer_name') = 'VARCHAR' THEN json_extract_string(s, '$.customer_name') END AS customer_name,
           CASE WHEN json_ok AND json_type(s, '$.mrr') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(s, '$.mrr') AS DOUBLE) END AS mrr,
           CASE WHEN json_ok AND json_type(s, '$.plan') = 'VARCHAR' THEN json_extract_string(s, '$.plan') END AS plan,
           CASE WHEN json_ok AND json_type(s, '$.industry') = 'VARCHAR' THEN json_extract_string(s, '$.industry') END AS industry,
           CASE WHEN json_ok AND json_type(s, '$.event_type') = 'VARCHAR' THEN json_extract_string(s, '$.event_type') END AS event_type,
           CASE WHEN json_ok AND json_type(s, '$.severity') = 'VARCHAR' THEN json_extract_string(s, '$.severity') END AS severity,
           CASE WHEN json_ok AND json_type(s, '$.timestamp') = 'VARCHAR' THEN json_extract_string(s, '$.timestamp') END AS "timestamp",
           CASE WHEN json_ok AND json_type(s, '$.error_type') = 'VARCHAR' THEN json_extract_string(s, '$.error_type') END AS error_type,
           CASE WHEN json_ok AND json_type(s, '$.error_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(s, '$.error_count') AS INTEGER) END AS error_count,
           CASE WHEN json_ok AND json_type(s, '$.ticket_subject') = 'VARCHAR' THEN json_extract_string(s, '$.ticket_subject') END AS ticket_subject,
           CASE WHEN json_ok AND json_type(s, '$.open_hours') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(s, '$.open_hours') AS INTEGER) END AS open_hours,
           CASE WHEN json_ok AND json_type(s, '$.session_duration_min') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(s, '$.session_duration_min') AS INTEGER) END AS session_duration_min,
           CASE WHEN json_ok AND json_type(s, '$.features_used') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(s, '$.features_used') AS INTEGER) END AS features_used
    FROM (
      SELECT "partition", "offset", value, broker_ts, json_ok, CASE WHEN json_ok THEN t END AS s
      FROM (
        SELECT "partition", "offset", value, "timestamp" AS broker_ts, t,
               coalesce(json_valid(t) AND left(ltrim(t, E' \t\n\r'), 1) = '{', false) AS json_ok
        FROM (SELECT *, try(decode(value)) AS t FROM event_messages)
      )
    )
  )
)
