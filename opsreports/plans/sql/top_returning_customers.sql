-- The 20 customers that returned the most value in 2023, ties to the smaller id.
WITH g AS (
  SELECT m.customer_id, CAST(SUM(CASE WHEN m.doc_type = 'I' THEN m.invoice_value ELSE 0 END) AS DECIMAL(28,2)) AS invoiced, CAST(abs(SUM(CASE WHEN m.doc_type = 'C' THEN m.invoice_value ELSE 0 END)) AS DECIMAL(28,2)) AS returned
  FROM (SELECT DISTINCT * FROM sales_moves WHERE CAST(txn_ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31') m WHERE m.customer_id IS NOT NULL GROUP BY m.customer_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY returned DESC, customer_id ASC) AS INTEGER) AS place FROM g)
SELECT r.place, r.customer_id, c.name, r.invoiced, r.returned, CAST(CASE WHEN (r.invoiced) IS NULL OR (r.invoiced) = 0 THEN NULL ELSE sign(r.returned) * sign(r.invoiced) * ((20000 * CAST(abs((r.returned) * 100) AS HUGEINT) + CAST(abs((r.invoiced) * 100) AS HUGEINT)) // (2 * CAST(abs((r.invoiced) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS return_rate
FROM r LEFT JOIN trade_customers c ON c.customer_id = r.customer_id WHERE r.place <= 20
