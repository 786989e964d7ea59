-- Net sales, cost and gross margin per route code and calendar month.
WITH g AS (
  SELECT o.route_code, CAST(date_trunc('month', m.txn_ts) AS DATE) AS month,
         CAST(SUM(m.invoice_value) AS DECIMAL(28,2)) AS net_sales,
         CAST(coalesce(SUM(m.cost_value), 0) AS DECIMAL(28,2)) AS cost,
         COUNT(*) FILTER (WHERE m.cost_value IS NULL) AS costless_lines
  FROM (SELECT DISTINCT * FROM sales_moves) m LEFT JOIN sales_orders o ON o.order_id = m.order_id GROUP BY 1, 2)
SELECT route_code, month, net_sales, cost, CAST(net_sales - cost AS DECIMAL(29,2)) AS margin,
       CAST(CASE WHEN (net_sales) IS NULL OR (net_sales) = 0 THEN NULL ELSE sign((net_sales - cost)) * sign(net_sales) * ((20000 * CAST(abs(((net_sales - cost)) * 100) AS HUGEINT) + CAST(abs((net_sales) * 100) AS HUGEINT)) // (2 * CAST(abs((net_sales) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS margin_pct, costless_lines FROM g
