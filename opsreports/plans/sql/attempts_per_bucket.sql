-- Attempts per agent and ten-minute bucket over all attempts with a time.
SELECT agent, time_bucket(INTERVAL 10 MINUTE, order_ts) AS bucket_start, COUNT(*) AS attempts, COUNT(DISTINCT agent_login) AS logins,
       MIN(order_ts) AS first_ts, MAX(order_ts) AS last_ts
FROM (SELECT DISTINCT * FROM order_attempts WHERE order_ts IS NOT NULL) a GROUP BY 1, 2
