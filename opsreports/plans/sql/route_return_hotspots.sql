-- Per route code and Monday week: invoiced, returned, return share, mean share of the 4 weeks before, and a flag.
WITH g AS (
  SELECT o.route_code, CAST(date_trunc('week', m.txn_ts) AS DATE) AS week,
         CAST(SUM(CASE WHEN m.doc_type = 'I' THEN m.invoice_value ELSE 0 END) AS DECIMAL(28,2)) AS invoiced,
         CAST(abs(SUM(CASE WHEN m.doc_type = 'C' THEN m.invoice_value ELSE 0 END)) AS DECIMAL(28,2)) AS returned
  FROM (SELECT DISTINCT * FROM sales_moves) m LEFT JOIN sales_orders o ON o.order_id = m.order_id GROUP BY 1, 2),
s AS (SELECT *, CAST(CASE WHEN (invoiced) IS NULL OR (invoiced) = 0 THEN NULL ELSE sign(returned) * sign(invoiced) * ((20000 * CAST(abs((returned) * 100) AS HUGEINT) + CAST(abs((invoiced) * 100) AS HUGEINT)) // (2 * CAST(abs((invoiced) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS return_share FROM g),
w AS (SELECT *, SUM(return_share) OVER p AS prev_sum, COUNT(return_share) OVER p AS prev_n FROM s
      WINDOW p AS (PARTITION BY route_code ORDER BY week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING))
SELECT route_code, week, invoiced, returned, return_share,
       CAST(CASE WHEN prev_n = 0 THEN NULL ELSE sign(prev_sum) * ((2 * CAST(abs(prev_sum) * 10000 AS HUGEINT) + prev_n)
            // (2 * prev_n)) * 0.0001 END AS DECIMAL(18,4)) AS trailing_share,
       coalesce(prev_n > 0 AND return_share * prev_n > prev_sum, false) AS hotspot
FROM w
