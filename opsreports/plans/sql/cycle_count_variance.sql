-- Per autumn 2023 campaign date: bins, value, net adjustment, variance text, working days left and pace.
WITH d AS (
  SELECT CAST(counted_ts AS DATE) AS count_date, COUNT(DISTINCT bin_code) AS bins_counted,
         CAST(SUM(unit_cost * wms_qty) AS DECIMAL(38,4)) AS wms_value,
         CAST(SUM(unit_cost * captured_qty) - SUM(unit_cost * wms_qty) AS DECIMAL(38,4)) AS net_adjustment
  FROM (SELECT DISTINCT ch.* FROM count_history ch JOIN (SELECT bin_code, zone FROM bins WHERE warehouse = '01' AND bin_level = 'Remove from Grid') e ON e.bin_code = ch.bin_code WHERE year(ch.counted_ts) = 2023 AND month(ch.counted_ts) IN (10, 11, 12)) x GROUP BY 1),
t AS (SELECT COUNT(*) AS total_bins FROM (SELECT bin_code, zone FROM bins WHERE warehouse = '01' AND bin_level = 'Remove from Grid') e),
r AS (
  SELECT d.*, t.total_bins,
         CAST((DATE '2023-12-15' - d.count_date) + 1
              - 2 * (CASE WHEN d.count_date <= DATE '2023-12-15'
                          THEN (SELECT COUNT(*) FROM range(d.count_date + INTERVAL 1 DAY, DATE '2023-12-15' + INTERVAL 1 DAY, INTERVAL 1 DAY) s(x) WHERE dayofweek(x) = 0)
                          ELSE -(SELECT COUNT(*) FROM range(DATE '2023-12-15' + INTERVAL 1 DAY, d.count_date + INTERVAL 1 DAY, INTERVAL 1 DAY) s(x) WHERE dayofweek(x) = 0) END)
              - CASE WHEN dayofweek(d.count_date) IN (0, 6) THEN 1 ELSE 0 END - 3 AS INTEGER) AS days_remaining
  FROM d, t)
SELECT count_date, bins_counted, total_bins, wms_value, net_adjustment,
       CASE WHEN wms_value IS NULL OR wms_value = 0 THEN NULL ELSE
         CAST(CAST(sign(net_adjustment) * ((20000 * CAST(abs(net_adjustment * 10000) AS HUGEINT) + CAST(abs(wms_value * 10000) AS HUGEINT))
              // (2 * CAST(abs(wms_value * 10000) AS HUGEINT))) * sign(wms_value) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS daily_variance,
       days_remaining,
       CASE WHEN days_remaining = 0 THEN NULL
            ELSE CAST(sign(total_bins - bins_counted) * sign(days_remaining) * (abs(total_bins - bins_counted) // abs(days_remaining)) AS BIGINT) END AS bins_per_day
FROM r
