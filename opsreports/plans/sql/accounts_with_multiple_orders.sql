-- Accounts with two or more enrollment orders.
SELECT account_id, COUNT(*) AS orders, COUNT(DISTINCT agent_login) AS logins, MIN(order_date) AS first_order_date,
       MAX(order_date) AS last_order_date, COUNT(*) FILTER (WHERE last_status IN ('Auditor Cancelled', 'Cancel for Inactivity')) AS cancelled
FROM (SELECT DISTINCT * FROM order_states) o GROUP BY account_id HAVING COUNT(*) >= 2
