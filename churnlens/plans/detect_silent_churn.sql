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
