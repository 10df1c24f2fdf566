SELECT min(id) AS id, customer_id, alert_type,
       CASE WHEN count(*) = 1 THEN min(severity) WHEN max(risk_score) >= 90 THEN 'critical'
            WHEN max(risk_score) >= 75 THEN 'high' WHEN max(risk_score) >= 40 THEN 'medium' ELSE 'low' END AS severity,
       max(risk_score) AS risk_score,
       CASE WHEN bool_or(status = 'closed') THEN 'closed' ELSE arg_min(status, id) END AS status,
       min(created_at) AS created_at, count(*) AS merged_alerts
FROM (SELECT *, CASE WHEN json_valid(details) THEN TRY_CAST(details ->> '$.window_start' AS TIMESTAMPTZ) END AS window_start FROM alerts)
GROUP BY customer_id, alert_type, window_start, CASE WHEN window_start IS NULL THEN id END
