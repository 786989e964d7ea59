WITH p AS (
  SELECT c.bin_code, c.stock_code, max((c.counted_ts, c.count_id)) AS last
  FROM count_history c JOIN bins b ON b.bin_code = c.bin_code
  WHERE b.warehouse = '01' AND b.bin_level = 'Remove from Grid' AND year(c.counted_ts) = 2023 GROUP BY ALL),
l AS (SELECT DISTINCT c.* FROM count_history c JOIN p ON c.count_id = p.last[2])
SELECT l.stock_code, any_value(s.description) AS description, count(*) AS positions, count(erp_qty) AS compared,
       count(*) FILTER (captured_qty = erp_qty) AS agreeing, sum(captured_qty) AS counted_qty,
       coalesce(sum(captured_qty - erp_qty), 0) AS qty_gap, coalesce(sum(unit_cost * (captured_qty - erp_qty)), 0) AS value_gap
FROM l LEFT JOIN stock_master s ON s.stock_code = l.stock_code GROUP BY l.stock_code
