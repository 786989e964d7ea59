WITH m AS (SELECT DISTINCT * FROM sales_moves),
l AS (SELECT date_trunc('month', m.txn_ts)::DATE AS month, o.route_code, s.product_class, m.customer_id, m.doc_type,
             m.invoice_value, m.cost_value
      FROM m LEFT JOIN sales_orders o ON o.order_id = m.order_id LEFT JOIN stock_master s ON s.stock_code = m.stock_code)
SELECT month, route_code, product_class, grouping(month) = 1 AS all_months, grouping(route_code) = 1 AS all_routes,
       grouping(product_class) = 1 AS all_classes, sum(invoice_value) AS net_sales,
       coalesce(sum(invoice_value) FILTER (doc_type = 'I'), 0) AS gross_sales,
       coalesce(sum(invoice_value) FILTER (doc_type = 'C'), 0) AS returns, sum(cost_value) AS cost,
       count(DISTINCT customer_id) AS customers
FROM l GROUP BY CUBE (month, route_code, product_class)
