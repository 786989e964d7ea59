-- Accounts added, dropped or changed in status between each tenant's two newest completed reporting sets.
WITH r AS (SELECT tenant, set_id, row_number() OVER (PARTITION BY tenant ORDER BY set_id DESC) AS rk
           FROM set_headers WHERE set_type = 'REPORTING' AND set_status = 'COMPLETED'),
p AS (SELECT * FROM r WHERE rk <= 2 AND tenant IN (SELECT tenant FROM r GROUP BY tenant HAVING COUNT(*) >= 2)),
st AS (SELECT l.tenant, p.rk, l.account_id, arg_max(l.customer_status, l.set_line_id) AS status
       FROM set_lines l JOIN p ON p.tenant = l.tenant AND p.set_id = l.set_id GROUP BY 1, 2, 3),
n AS (SELECT * FROM st WHERE rk = 1), o AS (SELECT * FROM st WHERE rk = 2)
SELECT coalesce(n.tenant, o.tenant) AS tenant, coalesce(n.account_id, o.account_id) AS account_id,
       CASE WHEN o.account_id IS NULL THEN 'ADDED' WHEN n.account_id IS NULL THEN 'DROPPED' ELSE 'STATUS_CHANGED' END AS change,
       o.status AS old_status, n.status AS new_status
FROM n FULL OUTER JOIN o ON o.tenant = n.tenant AND o.account_id = n.account_id
WHERE o.account_id IS NULL OR n.account_id IS NULL OR o.status IS DISTINCT FROM n.status
