-- Attempts and DMD check failures per login over 2024-01-23 to 2024-01-30.
SELECT agent_login, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE status = 'DMD Failure') AS total_dmd_failures
FROM (SELECT DISTINCT * FROM order_attempts WHERE order_date BETWEEN DATE '2024-01-23' AND DATE '2024-01-30') a WHERE agent_login IS NOT NULL GROUP BY agent_login
