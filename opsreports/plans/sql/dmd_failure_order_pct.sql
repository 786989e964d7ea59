-- Share of each login's attempts of 2024-01-23 to 2024-01-30 that failed the DMD check.
WITH g AS (SELECT agent_login, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'DMD Failure') AS f
           FROM (SELECT DISTINCT * FROM order_attempts WHERE order_date BETWEEN DATE '2024-01-23' AND DATE '2024-01-30') a WHERE agent_login IS NOT NULL GROUP BY agent_login)
SELECT agent_login, CAST(CASE WHEN (n) IS NULL OR (n) = 0 THEN NULL ELSE sign(f) * sign(n) * ((20000 * CAST(abs((f) * 100) AS HUGEINT) + CAST(abs((n) * 100) AS HUGEINT)) // (2 * CAST(abs((n) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS dmd_failure_order_pct FROM g
