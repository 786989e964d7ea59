-- Net, gross, cost and returns per route code and posting time for calendar years 2022 and 2023.
SELECT o.route_code, m.txn_ts, CAST(m.txn_ts AS DATE) AS txn_date,
       CAST(SUM(m.invoice_value) AS DECIMAL(28,2)) AS net_sales,
       CAST(SUM(CASE WHEN m.doc_type = 'I' THEN m.invoice_value ELSE 0 END) AS DECIMAL(28,2)) AS gross_sales,
       CAST(SUM(m.cost_value) AS DECIMAL(28,2)) AS cost,
       CAST(SUM(CASE WHEN m.doc_type = 'C' THEN m.invoice_value ELSE 0 END) AS DECIMAL(28,2)) AS returns
FROM (SELECT DISTINCT * FROM sales_moves WHERE year(txn_ts) IN (2022, 2023)) m
LEFT JOIN sales_orders o ON o.order_id = m.order_id
GROUP BY o.route_code, m.txn_ts
