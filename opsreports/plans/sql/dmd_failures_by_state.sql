-- Attempts, DMD failures and overrides per company, state and month over all attempts.
WITH g AS (SELECT company_code, state, CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS attempts,
                  COUNT(*) FILTER (WHERE status = 'DMD Failure') AS failures, COUNT(*) FILTER (WHERE dmd_override = 'Y') AS overridden
           FROM (SELECT DISTINCT * FROM order_attempts) a GROUP BY 1, 2, 3)
SELECT company_code, state, month, attempts, failures, overridden, CAST(CASE WHEN (attempts) IS NULL OR (attempts) = 0 THEN NULL ELSE sign(failures) * sign(attempts) * ((20000 * CAST(abs((failures) * 100) AS HUGEINT) + CAST(abs((attempts) * 100) AS HUGEINT)) // (2 * CAST(abs((attempts) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS failure_rate FROM g
