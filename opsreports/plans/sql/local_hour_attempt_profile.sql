-- Attempts, failures and California attempts per company, Central-time weekday (1 = Sunday) and hour.
SELECT a.company_code, CAST(dayofweek(l.t) + 1 AS INTEGER) AS local_weekday, CAST(hour(l.t) AS INTEGER) AS local_hour, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE a.status = 'DMD Failure') AS failures, COUNT(*) FILTER (WHERE a.state = 'CA') AS ca_attempts
FROM (SELECT DISTINCT * FROM order_attempts WHERE order_ts IS NOT NULL) a,
     LATERAL (SELECT timezone('America/Chicago', a.order_ts AT TIME ZONE 'UTC') AS t) l
GROUP BY 1, 2, 3
