WITH m AS (SELECT DISTINCT * FROM sales_moves),
s AS (SELECT c.move_id, max((i.txn_ts, i.move_id)) AS best
      FROM m c JOIN m i ON i.customer_id = c.customer_id AND i.stock_code = c.stock_code AND i.txn_ts <= c.txn_ts
      WHERE c.doc_type = 'C' AND i.doc_type = 'I' GROUP BY c.move_id)
SELECT c.move_id, c.customer_id, c.stock_code, c.invoice_value AS credit_value, i.move_id AS sale_move_id,
       i.invoice_value AS sale_value, datediff('day', i.txn_ts::DATE, c.txn_ts::DATE)::INT AS days_to_return
FROM m c LEFT JOIN s ON s.move_id = c.move_id LEFT JOIN m i ON i.move_id = s.best[2]
WHERE c.doc_type = 'C'
