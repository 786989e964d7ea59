-- Invoiced and credited value per posting period, customer, day and salesperson in 2023.
SELECT m.txn_year, m.txn_month, m.customer_id, c.name, CAST(m.txn_ts AS DATE) AS txn_date, m.salesperson,
       CAST(SUM(CASE WHEN m.doc_type = 'I' THEN m.invoice_value ELSE 0 END) AS DECIMAL(28,2)) AS invoices,
       CAST(SUM(CASE WHEN m.doc_type = 'C' THEN m.invoice_value ELSE 0 END) AS DECIMAL(28,2)) AS credits
FROM (SELECT DISTINCT * FROM sales_moves WHERE CAST(txn_ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31') m LEFT JOIN trade_customers c ON c.customer_id = m.customer_id
GROUP BY m.txn_year, m.txn_month, m.customer_id, c.name, CAST(m.txn_ts AS DATE), m.salesperson
