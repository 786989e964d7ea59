-- Autumn 2023 campaign adjustment value per zone of eligible bins, split into gains and losses.
WITH a AS (SELECT e.zone, x.unit_cost * (x.captured_qty - x.wms_qty) AS adj FROM (SELECT DISTINCT ch.* FROM count_history ch JOIN (SELECT bin_code, zone FROM bins WHERE warehouse = '01' AND bin_level = 'Remove from Grid') e ON e.bin_code = ch.bin_code WHERE year(ch.counted_ts) = 2023 AND month(ch.counted_ts) IN (10, 11, 12)) x JOIN (SELECT bin_code, zone FROM bins WHERE warehouse = '01' AND bin_level = 'Remove from Grid') e ON e.bin_code = x.bin_code)
SELECT zone, CAST(coalesce(SUM(adj) FILTER (WHERE adj > 0), 0) AS DECIMAL(38,4)) AS gains,
       CAST(coalesce(SUM(adj) FILTER (WHERE adj < 0), 0) AS DECIMAL(38,4)) AS losses,
       CAST(coalesce(SUM(adj) FILTER (WHERE adj > 0), 0) + coalesce(SUM(adj) FILTER (WHERE adj < 0), 0) AS DECIMAL(38,4)) AS net,
       COUNT(*) FILTER (WHERE adj IS NULL) AS unvalued_lines
FROM a GROUP BY zone
