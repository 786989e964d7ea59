-- Per login: ten-minute buckets of 2024-01-23 to 2024-01-30 in which one agent made more than 5 attempts.
WITH b AS (SELECT time_bucket(INTERVAL 10 MINUTE, order_ts) AS bucket, agent, COUNT(*) AS n, MIN(agent_login) AS agent_login
           FROM (SELECT DISTINCT * FROM order_attempts WHERE order_date BETWEEN DATE '2024-01-23' AND DATE '2024-01-30') a GROUP BY 1, 2)
SELECT agent_login, COUNT(*) FILTER (WHERE n > 5) AS attempts_above_velocity FROM b WHERE agent_login IS NOT NULL GROUP BY agent_login
