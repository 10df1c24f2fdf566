SELECT customer_id, previous_logins, recent_logins, 1 - recent_logins / previous_logins AS drop_ratio
FROM (
  SELECT customer_id,
         count(*) FILTER (WHERE event_ts >= TIMESTAMPTZ '2026-10-25 00:00:00+00') AS recent_logins,
         count(*) FILTER (WHERE event_ts < TIMESTAMPTZ '2026-10-25 00:00:00+00') AS previous_logins
  FROM parsed_events
  WHERE reject_reason IS NULL AND event_type = 'login'
    AND event_ts >= TIMESTAMPTZ '2026-10-18 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-11-01 00:00:00+00'
  GROUP BY customer_id
)
WHERE previous_logins > 0 AND recent_logins <= previous_logins * (1 - 0.8)
