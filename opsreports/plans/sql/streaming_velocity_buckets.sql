-- (agent, ten-minute bucket) pairs with more than 5 attempts over the whole stream.
SELECT agent, time_bucket(INTERVAL 10 MINUTE, order_ts) AS bucket_start, COUNT(*) AS attempts, MIN(agent_login) AS login
FROM (SELECT DISTINCT * FROM order_attempts WHERE order_ts IS NOT NULL) a GROUP BY 1, 2 HAVING COUNT(*) > 5
