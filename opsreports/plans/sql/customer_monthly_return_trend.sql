-- Per customer and posting period: invoiced, returned, rate and change from the previous period.
WITH g AS (
  SELECT m.customer_id, m.txn_year, m.txn_month, CAST(SUM(CASE WHEN m.doc_type = 'I' THEN m.invoice_value ELSE 0 END) AS DECIMAL(28,2)) AS invoiced,
         CAST(abs(SUM(CASE WHEN m.doc_type = 'C' THEN m.invoice_value ELSE 0 END)) AS DECIMAL(28,2)) AS returned
  FROM (SELECT DISTINCT * FROM sales_moves WHERE customer_id IS NOT NULL) m GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(CASE WHEN (invoiced) IS NULL OR (invoiced) = 0 THEN NULL ELSE sign(returned) * sign(invoiced) * ((20000 * CAST(abs((returned) * 100) AS HUGEINT) + CAST(abs((invoiced) * 100) AS HUGEINT)) // (2 * CAST(abs((invoiced) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS return_rate FROM g)
SELECT customer_id, txn_year, txn_month, invoiced, returned, return_rate,
       CAST(return_rate - lag(return_rate) OVER (PARTITION BY customer_id ORDER BY txn_year, txn_month) AS DECIMAL(19,4))
         AS rate_change
FROM r
