-- Attempts and DMD failures per login and order date over the whole stream.
WITH g AS (SELECT agent_login, order_date, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE status = 'DMD Failure') AS failures
           FROM (SELECT DISTINCT * FROM order_attempts WHERE agent_login IS NOT NULL) a GROUP BY 1, 2)
SELECT agent_login, order_date, attempts, failures, CAST(CASE WHEN (attempts) IS NULL OR (attempts) = 0 THEN NULL ELSE sign(failures) * sign(attempts) * ((20000 * CAST(abs((failures) * 100) AS HUGEINT) + CAST(abs((attempts) * 100) AS HUGEINT)) // (2 * CAST(abs((attempts) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS failure_pct FROM g
