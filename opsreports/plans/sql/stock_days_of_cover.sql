WITH p AS (
  SELECT c.bin_code, c.stock_code, max((c.counted_ts, c.count_id, c.captured_qty)) AS last
  FROM count_history c JOIN bins b ON b.bin_code = c.bin_code
  WHERE b.warehouse = '01' AND b.bin_level = 'Remove from Grid' AND year(c.counted_ts) = 2023 GROUP BY ALL),
h AS (SELECT stock_code, sum(last[3]) AS on_hand FROM p GROUP BY ALL),
s AS (SELECT stock_code, sum(invoice_qty) AS units_sold FROM (SELECT DISTINCT * FROM sales_moves)
      WHERE doc_type = 'I' AND txn_ts::DATE BETWEEN '2023-10-03' AND '2023-12-31' GROUP BY ALL)
SELECT stock_code, m.supplier_id, on_hand, coalesce(units_sold, 0) AS units_sold,
       CASE WHEN units_sold > 0 THEN
         (sign(on_hand) * (((abs(on_hand) * 100)::HUGEINT * 1800 + (units_sold * 100)::HUGEINT)
                           // ((units_sold * 100)::HUGEINT * 2)))::DECIMAL(26,0) * 0.1 END AS days_of_cover
FROM h FULL JOIN s USING (stock_code) LEFT JOIN stock_master m USING (stock_code) WHERE stock_code IS NOT NULL
