-- Share of invoiced value returned per delivery route code in 2023.
WITH g AS (
  SELECT o.route_code, COUNT(DISTINCT m.move_id) AS lines, CAST(SUM(CASE WHEN m.doc_type = 'I' THEN m.invoice_value ELSE 0 END) AS DECIMAL(28,2)) AS invoiced,
         CAST(abs(SUM(CASE WHEN m.doc_type = 'C' THEN m.invoice_value ELSE 0 END)) AS DECIMAL(28,2)) AS returned
  FROM (SELECT DISTINCT * FROM sales_moves WHERE CAST(txn_ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31') m LEFT JOIN sales_orders o ON o.order_id = m.order_id GROUP BY o.route_code)
SELECT route_code, lines, invoiced, returned, CAST(CASE WHEN (invoiced) IS NULL OR (invoiced) = 0 THEN NULL ELSE sign(returned) * sign(invoiced) * ((20000 * CAST(abs((returned) * 100) AS HUGEINT) + CAST(abs((invoiced) * 100) AS HUGEINT)) // (2 * CAST(abs((invoiced) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS return_rate FROM g
