-- Lifetime counted, WMS and ERP quantity and value per bin code in the count history.
SELECT bin_code, COUNT(*) AS count_lines,
       CAST(SUM(captured_qty) AS DECIMAL(22,2)) AS captured_qty, CAST(SUM(unit_cost * captured_qty) AS DECIMAL(38,4)) AS captured_value,
       CAST(SUM(wms_qty) AS DECIMAL(22,2)) AS wms_qty, CAST(SUM(unit_cost * wms_qty) AS DECIMAL(38,4)) AS wms_value,
       CAST(SUM(erp_qty) AS DECIMAL(22,2)) AS erp_qty, CAST(SUM(unit_cost * erp_qty) AS DECIMAL(38,4)) AS erp_value,
       MIN(counted_ts) AS first_counted, MAX(counted_ts) AS last_counted
FROM (SELECT DISTINCT * FROM count_history) ch GROUP BY bin_code
