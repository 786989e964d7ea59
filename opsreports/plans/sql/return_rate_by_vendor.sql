-- Share of sold value returned per supplier in 2023.
WITH g AS (
  SELECT s.supplier_id, CAST(SUM(CASE WHEN m.doc_type = 'I' THEN m.invoice_value ELSE 0 END) AS DECIMAL(28,2)) AS gross_sales, CAST(abs(SUM(CASE WHEN m.doc_type = 'C' THEN m.invoice_value ELSE 0 END)) AS DECIMAL(28,2)) AS returned,
         CAST(abs(SUM(CASE WHEN m.doc_type = 'C' THEN m.invoice_qty ELSE 0 END)) AS DECIMAL(22,2)) AS units_returned
  FROM (SELECT DISTINCT * FROM sales_moves WHERE CAST(txn_ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31') m LEFT JOIN stock_master s ON s.stock_code = m.stock_code GROUP BY s.supplier_id)
SELECT supplier_id, gross_sales, returned, units_returned, CAST(CASE WHEN (gross_sales) IS NULL OR (gross_sales) = 0 THEN NULL ELSE sign(returned) * sign(gross_sales) * ((20000 * CAST(abs((returned) * 100) AS HUGEINT) + CAST(abs((gross_sales) * 100) AS HUGEINT)) // (2 * CAST(abs((gross_sales) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS return_rate FROM g
