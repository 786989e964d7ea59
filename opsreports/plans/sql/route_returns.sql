-- Invoiced and credited value per posting period, route text and posting time in 2023.
SELECT m.txn_year, m.txn_month, o.route_text, m.txn_ts, CAST(m.txn_ts AS DATE) AS txn_date,
       CAST(SUM(CASE WHEN m.doc_type = 'I' THEN m.invoice_value ELSE 0 END) AS DECIMAL(28,2)) AS invoices,
       CAST(SUM(CASE WHEN m.doc_type = 'C' THEN m.invoice_value ELSE 0 END) AS DECIMAL(28,2)) AS credits
FROM (SELECT DISTINCT * FROM sales_moves WHERE CAST(txn_ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31') m LEFT JOIN sales_orders o ON o.order_id = m.order_id
GROUP BY m.txn_year, m.txn_month, o.route_text, m.txn_ts
