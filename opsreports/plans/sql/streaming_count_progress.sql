-- Per count date over the whole stream: eligible bins counted, WMS value, counted value and net adjustment.
WITH d AS (
  SELECT CAST(ch.counted_ts AS DATE) AS count_date, COUNT(DISTINCT ch.bin_code) AS bins_counted,
         CAST(SUM(ch.unit_cost * ch.wms_qty) AS DECIMAL(38,4)) AS wms_value,
         CAST(SUM(ch.unit_cost * ch.captured_qty) AS DECIMAL(38,4)) AS counted_value
  FROM (SELECT DISTINCT c.* FROM count_history c JOIN bins b ON b.bin_code = c.bin_code
        WHERE b.warehouse = '01' AND b.bin_level = 'Remove from Grid') ch GROUP BY 1)
SELECT count_date, bins_counted, wms_value, counted_value, CAST(counted_value - wms_value AS DECIMAL(38,4)) AS net_adjustment FROM d
