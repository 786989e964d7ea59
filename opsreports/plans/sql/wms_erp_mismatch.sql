-- Per warehouse and month: lines where WMS and ERP on-hand disagree, with the value gap.
SELECT b.warehouse, CAST(date_trunc('month', ch.counted_ts) AS DATE) AS month, COUNT(*) AS count_lines,
       COUNT(*) FILTER (WHERE ch.wms_qty IS NOT NULL AND ch.erp_qty IS NOT NULL) AS compared_lines,
       COUNT(*) FILTER (WHERE ch.wms_qty IS NOT NULL AND ch.erp_qty IS NOT NULL AND ch.wms_qty <> ch.erp_qty) AS mismatched_lines,
       CAST(coalesce(SUM(ch.unit_cost * (ch.erp_qty - ch.wms_qty))
            FILTER (WHERE ch.wms_qty IS NOT NULL AND ch.erp_qty IS NOT NULL AND ch.unit_cost IS NOT NULL), 0) AS DECIMAL(38,4)) AS gap_value
FROM (SELECT DISTINCT * FROM count_history) ch LEFT JOIN bins b ON b.bin_code = ch.bin_code
GROUP BY 1, 2
