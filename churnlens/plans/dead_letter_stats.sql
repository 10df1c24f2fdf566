SELECT status, count(*) AS events FROM undelivered_events GROUP BY status
