-- Share of each login's orders of 2024-01-23 to 2024-01-30 whose last status is a cancellation, per tenant.
WITH g AS (
  SELECT CASE company_code WHEN 'AST' THEN 'ASSIST' WHEN 'HHV' THEN 'ENTOUCH' END AS tenant, agent_login, COUNT(*) AS orders,
         COUNT(*) FILTER (WHERE last_status IN ('Auditor Cancelled', 'Cancel for Inactivity')) AS cancelled
  FROM (SELECT DISTINCT * FROM order_states WHERE order_date BETWEEN DATE '2024-01-23' AND DATE '2024-01-30' AND agent_login IS NOT NULL) o WHERE company_code IN ('AST', 'HHV') GROUP BY 1, 2)
SELECT tenant, agent_login, orders, cancelled, CAST(CASE WHEN (orders) IS NULL OR (orders) = 0 THEN NULL ELSE sign(cancelled) * sign(orders) * ((20000 * CAST(abs((cancelled) * 100) AS HUGEINT) + CAST(abs((orders) * 100) AS HUGEINT)) // (2 * CAST(abs((orders) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS cancelled_order_pct FROM g
