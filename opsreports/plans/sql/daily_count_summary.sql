-- Per count date over all years: eligible bins counted, lines, WMS value, counted value and net adjustment.
WITH d AS (
  SELECT CAST(ch.counted_ts AS DATE) AS count_date, COUNT(DISTINCT ch.bin_code) AS bins_counted, COUNT(*) AS count_lines,
         CAST(SUM(ch.unit_cost * ch.wms_qty) AS DECIMAL(38,4)) AS wms_value,
         CAST(SUM(ch.unit_cost * ch.captured_qty) AS DECIMAL(38,4)) AS counted_value
  FROM (SELECT DISTINCT c.* FROM count_history c JOIN (SELECT bin_code, zone FROM bins WHERE warehouse = '01' AND bin_level = 'Remove from Grid') e ON e.bin_code = c.bin_code) ch GROUP BY 1)
SELECT count_date, bins_counted, count_lines, wms_value, counted_value,
       CAST(counted_value - wms_value AS DECIMAL(38,4)) AS net_adjustment FROM d
