SELECT CAST(row_number() OVER (ORDER BY priority_score DESC NULLS LAST, customer_id, alert_type) AS INTEGER) AS rank,
       customer_id, name, mrr, alert_type, risk_score, severity, priority_score
FROM (
  SELECT p.customer_id, a.name, a.mrr, p.alert_type, p.risk_score, p.severity,
         CASE WHEN a.mrr + 1 > 0 THEN p.risk_score * ln(a.mrr + 1) END AS priority_score
  FROM (
SELECT customer_id, alert_type, max(risk_score) AS risk_score,
       CASE WHEN max(risk_score) >= 90 THEN 'critical' WHEN max(risk_score) >= 75 THEN 'high' WHEN max(risk_score) >= 40 THEN 'medium' ELSE 'low' END AS severity,
       arg_min(window_start, [-risk_score, epoch_us(window_start)]) AS first_peak_start,
       count(*) AS windows
FROM (
SELECT customer_id, alert_type, window_start, window_end, max(risk_score) AS risk_score,
       CASE WHEN max(risk_score) >= 90 THEN 'critical' WHEN max(risk_score) >= 75 THEN 'high' WHEN max(risk_score) >= 40 THEN 'medium' ELSE 'low' END AS severity
FROM (
  SELECT customer_id, alert_type, window_start, window_end, risk_score FROM (
SELECT window_start, window_end, customer_id, customer_name, mrr, plan, error_count, error_types,
       'incident' AS alert_type, risk_score, CASE WHEN risk_score >= 90 THEN 'critical' WHEN risk_score >= 75 THEN 'high' WHEN risk_score >= 40 THEN 'medium' ELSE 'low' END AS severity
FROM (SELECT *, CAST(least(100, 12 * error_count) AS INTEGER) AS risk_score FROM (
SELECT to_timestamp(pane * 600) AS window_start, to_timestamp(pane * 600 + 3600) AS window_end,
       customer_id, customer_name, mrr, plan, count(*) AS error_count,
       ['low', 'medium', 'high', 'critical'][max(CASE severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 WHEN 'critical' THEN 4 END)] AS max_severity,
       list_sort(list_distinct(list(error_type))) AS error_types
FROM (
  SELECT *, floor(epoch_us(event_ts) / 600000000)::BIGINT - i AS pane
  FROM parsed_events, range(6) r(i)
  WHERE reject_reason IS NULL AND event_type = 'error'
)
GROUP BY pane, customer_id, customer_name, mrr, plan
) WHERE error_count >= 5)
  )
  UNION ALL
  SELECT customer_id, alert_type, window_start, window_end, risk_score FROM (
SELECT window_start, window_end, customer_id, customer_name, mrr, plan, ticket_count, max_open_hours,
       'support' AS alert_type, risk_score, CASE WHEN risk_score >= 90 THEN 'critical' WHEN risk_score >= 75 THEN 'high' WHEN risk_score >= 40 THEN 'medium' ELSE 'low' END AS severity
FROM (SELECT *, CAST(least(100, 20 * ticket_count + CASE WHEN max_open_hours > 24 THEN 20 ELSE 0 END) AS INTEGER) AS risk_score FROM (
SELECT to_timestamp(pane * 3600) AS window_start, to_timestamp(pane * 3600 + 86400) AS window_end,
       customer_id, customer_name, mrr, plan, count(*) AS ticket_count,
       max(open_hours) AS max_open_hours,
       ['low', 'medium', 'high', 'critical'][max(CASE severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 WHEN 'critical' THEN 4 END)] AS max_severity
FROM (
  SELECT *, floor(epoch_us(event_ts) / 3600000000)::BIGINT - i AS pane
  FROM parsed_events, range(24) r(i)
  WHERE reject_reason IS NULL AND event_type = 'support_ticket'
)
GROUP BY pane, customer_id, customer_name, mrr, plan
) WHERE ticket_count >= 3)
  )
  UNION ALL
  SELECT customer_id, alert_type, window_start, window_end, risk_score FROM (
SELECT window_start, window_end, customer_id, customer_name, mrr, plan, login_count, avg_features_used,
       'silent_churn' AS alert_type, risk_score, CASE WHEN risk_score >= 90 THEN 'critical' WHEN risk_score >= 75 THEN 'high' WHEN risk_score >= 40 THEN 'medium' ELSE 'low' END AS severity
FROM (SELECT *, CAST(greatest(0, 100 - 5 * login_count) AS INTEGER) AS risk_score FROM (
SELECT to_timestamp(pane * 86400) AS window_start, to_timestamp(pane * 86400 + 604800) AS window_end,
       customer_id, customer_name, mrr, plan, count(*) AS login_count,
       avg(features_used) AS avg_features_used
FROM (
  SELECT *, floor(epoch_us(event_ts) / 86400000000)::BIGINT - i AS pane
  FROM parsed_events, range(7) r(i)
  WHERE reject_reason IS NULL AND event_type = 'login'
)
GROUP BY pane, customer_id, customer_name, mrr, plan
) WHERE login_count <= 3
  AND window_start >= (SELECT date_trunc('day', min(event_ts)) FROM parsed_events WHERE reject_reason IS NULL)
  AND window_end <= (SELECT date_trunc('day', max(event_ts)) + INTERVAL 1 DAY FROM parsed_events WHERE reject_reason IS NULL))
  )
)
GROUP BY customer_id, alert_type, window_start, window_end
)
GROUP BY customer_id, alert_type
  ) p JOIN accounts a ON p.customer_id = a.id
)
ORDER BY rank
LIMIT 100
