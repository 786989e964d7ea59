-- Per counter and month: lines, lines disagreeing with the WMS, and the absolute value of the gaps.
WITH g AS (
  SELECT counter_login, CAST(date_trunc('month', counted_ts) AS DATE) AS month, COUNT(*) AS count_lines,
         COUNT(*) FILTER (WHERE wms_qty IS NOT NULL AND captured_qty <> wms_qty) AS mismatched_lines,
         CAST(coalesce(SUM(abs(unit_cost * (captured_qty - wms_qty))) FILTER (WHERE unit_cost IS NOT NULL AND wms_qty IS NOT NULL), 0)
              AS DECIMAL(38,4)) AS abs_variance_value
  FROM (SELECT DISTINCT * FROM count_history) ch GROUP BY 1, 2)
SELECT counter_login, month, count_lines, mismatched_lines, abs_variance_value,
       CAST(CASE WHEN (count_lines) IS NULL OR (count_lines) = 0 THEN NULL ELSE sign(mismatched_lines) * sign(count_lines) * ((20000 * CAST(abs((mismatched_lines) * 100) AS HUGEINT) + CAST(abs((count_lines) * 100) AS HUGEINT)) // (2 * CAST(abs((count_lines) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS mismatch_rate FROM g
