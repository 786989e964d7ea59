-- Counted, WMS and ERP quantity and value per eligible bin and count date of 2023, never-counted bins included.
WITH c AS (
  SELECT ch.bin_code, CAST(ch.counted_ts AS DATE) AS count_date,
         CAST(SUM(ch.captured_qty) AS DECIMAL(22,2)) AS captured_qty,
         CAST(SUM(ch.unit_cost * ch.captured_qty) AS DECIMAL(38,4)) AS captured_value,
         CAST(SUM(ch.wms_qty) AS DECIMAL(22,2)) AS wms_qty,
         CAST(SUM(ch.unit_cost * ch.wms_qty) AS DECIMAL(38,4)) AS wms_value,
         CAST(SUM(ch.erp_qty) AS DECIMAL(22,2)) AS erp_qty,
         CAST(SUM(ch.unit_cost * ch.erp_qty) AS DECIMAL(38,4)) AS erp_value
  FROM (SELECT DISTINCT * FROM count_history WHERE year(counted_ts) = 2023) ch GROUP BY 1, 2)
SELECT e.bin_code, c.count_date, c.captured_qty, c.captured_value, c.wms_qty, c.wms_value, c.erp_qty, c.erp_value
FROM (SELECT bin_code, zone FROM bins WHERE warehouse = '01' AND bin_level = 'Remove from Grid') e LEFT JOIN c ON c.bin_code = e.bin_code
