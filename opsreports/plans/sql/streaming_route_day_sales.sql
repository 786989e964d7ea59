-- Net, gross and returned sales and distinct lines per route code and posting day over the whole stream.
SELECT o.route_code, CAST(m.txn_ts AS DATE) AS txn_date, CAST(SUM(m.invoice_value) AS DECIMAL(28,2)) AS net_sales,
       CAST(SUM(CASE WHEN m.doc_type = 'I' THEN m.invoice_value ELSE 0 END) AS DECIMAL(28,2)) AS gross_sales,
       CAST(SUM(CASE WHEN m.doc_type = 'C' THEN m.invoice_value ELSE 0 END) AS DECIMAL(28,2)) AS returns,
       COUNT(DISTINCT m.move_id) AS lines
FROM (SELECT DISTINCT * FROM sales_moves) m LEFT JOIN sales_orders o ON o.order_id = m.order_id GROUP BY 1, 2
