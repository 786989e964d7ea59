-- The newest completed reporting set per tenant with its distinct lines and accounts.
WITH latest AS (SELECT tenant, MAX(set_id) AS set_id FROM set_headers WHERE set_type = 'REPORTING' AND set_status = 'COMPLETED' GROUP BY tenant)
SELECT l.tenant, l.set_id, s.activity_month, s.created_ts,
       (SELECT COUNT(DISTINCT set_line_id) FROM set_lines x WHERE x.set_id = l.set_id) AS line_count,
       (SELECT COUNT(DISTINCT account_id) FROM set_lines x WHERE x.set_id = l.set_id) AS accounts
FROM latest l JOIN set_headers s ON s.set_id = l.set_id
