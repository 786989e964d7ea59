-- Units and value sold and returned per supplier and day in 2023.
SELECT s.supplier_id, CAST(m.txn_ts AS DATE) AS txn_date,
       CAST(SUM(CASE WHEN m.doc_type = 'I' THEN m.invoice_qty ELSE 0 END) AS DECIMAL(22,2)) AS units_sold,
       CAST(SUM(CASE WHEN m.doc_type = 'I' THEN m.invoice_value ELSE 0 END) AS DECIMAL(28,2)) AS gross_sales,
       CAST(SUM(CASE WHEN m.doc_type = 'C' THEN m.invoice_qty ELSE 0 END) AS DECIMAL(22,2)) AS units_returned,
       CAST(SUM(CASE WHEN m.doc_type = 'C' THEN m.invoice_value ELSE 0 END) AS DECIMAL(28,2)) AS total_returned
FROM (SELECT DISTINCT * FROM sales_moves WHERE CAST(txn_ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31') m LEFT JOIN stock_master s ON s.stock_code = m.stock_code
GROUP BY s.supplier_id, CAST(m.txn_ts AS DATE)
