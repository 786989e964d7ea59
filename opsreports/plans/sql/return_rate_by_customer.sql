-- Share of invoiced value each customer returned in 2023.
WITH g AS (
  SELECT m.customer_id, CAST(SUM(CASE WHEN m.doc_type = 'I' THEN m.invoice_value ELSE 0 END) AS DECIMAL(28,2)) AS invoiced, CAST(abs(SUM(CASE WHEN m.doc_type = 'C' THEN m.invoice_value ELSE 0 END)) AS DECIMAL(28,2)) AS returned
  FROM (SELECT DISTINCT * FROM sales_moves WHERE CAST(txn_ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31') m GROUP BY m.customer_id)
SELECT g.customer_id, c.name, g.invoiced, g.returned, CAST(CASE WHEN (g.invoiced) IS NULL OR (g.invoiced) = 0 THEN NULL ELSE sign(g.returned) * sign(g.invoiced) * ((20000 * CAST(abs((g.returned) * 100) AS HUGEINT) + CAST(abs((g.invoiced) * 100) AS HUGEINT)) // (2 * CAST(abs((g.invoiced) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS return_rate
FROM g LEFT JOIN trade_customers c ON c.customer_id = g.customer_id
