-- Per login and month: attempts with and without a DMD override and the failure share of each.
WITH g AS (
  SELECT agent_login, CAST(date_trunc('month', order_date) AS DATE) AS month,
         COUNT(*) FILTER (WHERE dmd_override = 'Y') AS overridden,
         COUNT(*) FILTER (WHERE dmd_override = 'Y' AND status = 'DMD Failure') AS of,
         COUNT(*) FILTER (WHERE dmd_override IS DISTINCT FROM 'Y') AS plain,
         COUNT(*) FILTER (WHERE dmd_override IS DISTINCT FROM 'Y' AND status = 'DMD Failure') AS pf
  FROM (SELECT DISTINCT * FROM order_attempts WHERE agent_login IS NOT NULL) a GROUP BY 1, 2)
SELECT agent_login, month, overridden, plain, CAST(CASE WHEN (overridden) IS NULL OR (overridden) = 0 THEN NULL ELSE sign(of) * sign(overridden) * ((20000 * CAST(abs((of) * 100) AS HUGEINT) + CAST(abs((overridden) * 100) AS HUGEINT)) // (2 * CAST(abs((overridden) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS overridden_failure_rate, CAST(CASE WHEN (plain) IS NULL OR (plain) = 0 THEN NULL ELSE sign(pf) * sign(plain) * ((20000 * CAST(abs((pf) * 100) AS HUGEINT) + CAST(abs((plain) * 100) AS HUGEINT)) // (2 * CAST(abs((plain) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS plain_failure_rate FROM g
