-- One row of autumn 2023 campaign progress.
WITH d AS (
  SELECT CAST(counted_ts AS DATE) AS count_date, COUNT(DISTINCT bin_code) AS bins,
         SUM(unit_cost * wms_qty) AS wms_value, SUM(unit_cost * captured_qty) AS counted_value
  FROM (SELECT DISTINCT ch.* FROM count_history ch JOIN (SELECT bin_code, zone FROM bins WHERE warehouse = '01' AND bin_level = 'Remove from Grid') e ON e.bin_code = ch.bin_code WHERE year(ch.counted_ts) = 2023 AND month(ch.counted_ts) IN (10, 11, 12)) x GROUP BY 1),
t AS (SELECT COUNT(*) AS total_bins FROM (SELECT bin_code, zone FROM bins WHERE warehouse = '01' AND bin_level = 'Remove from Grid') e)
SELECT CAST(53 AS INTEGER) AS scheduled_days, t.total_bins,
       CAST((SELECT SUM(bins) FROM d) AS BIGINT) AS bins_counted,
       CAST(t.total_bins - (SELECT SUM(bins) FROM d) AS BIGINT) AS bins_not_counted,
       CAST((SELECT SUM(wms_value) FROM d) AS DECIMAL(38,4)) AS value_counted,
       CAST((SELECT SUM(counted_value - wms_value) FROM d) AS DECIMAL(38,4)) AS net_adjustments
FROM t
