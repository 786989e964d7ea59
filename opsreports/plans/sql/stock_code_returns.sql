-- Units sold and returned per stock code and calendar month over all lines.
WITH g AS (
  SELECT m.stock_code, CAST(date_trunc('month', m.txn_ts) AS DATE) AS month,
         CAST(SUM(CASE WHEN m.doc_type = 'I' THEN m.invoice_qty ELSE 0 END) AS DECIMAL(22,2)) AS units_sold,
         CAST(abs(SUM(CASE WHEN m.doc_type = 'C' THEN m.invoice_qty ELSE 0 END)) AS DECIMAL(22,2)) AS units_returned
  FROM (SELECT DISTINCT * FROM sales_moves) m GROUP BY 1, 2)
SELECT stock_code, month, units_sold, units_returned, CAST(CASE WHEN (units_sold) IS NULL OR (units_sold) = 0 THEN NULL ELSE sign(units_returned) * sign(units_sold) * ((20000 * CAST(abs((units_returned) * 100) AS HUGEINT) + CAST(abs((units_sold) * 100) AS HUGEINT)) // (2 * CAST(abs((units_sold) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS unit_return_rate FROM g
