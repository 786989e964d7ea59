WITH latest AS (
  SELECT tenant, max(set_id) AS set_id FROM set_headers
  WHERE set_type = 'REPORTING' AND set_status = 'COMPLETED' GROUP BY tenant),
masters AS (
  SELECT r.agent_id, coalesce(g.agent_id, m.agent_id, r.agent_id) AS master_id
  FROM agents r LEFT JOIN agents m ON m.agent_id = r.parent_id LEFT JOIN agents g ON g.agent_id = m.parent_id),
a AS (
  SELECT account_id, agent_id, if(company_id = 1, 'ASSIST', 'ENTOUCH') AS tenant,
         CAST(date_trunc('month', created_ts) AS DATE) AS created_month
  FROM subscriber_accounts WHERE company_id IN (1, 6)),
s1 AS (SELECT * FROM a WHERE account_id IN (SELECT account_id FROM order_states)),
s2 AS (SELECT * FROM s1 WHERE account_id IN (
  SELECT account_id FROM order_states
  WHERE last_status IS NULL OR last_status NOT IN ('Auditor Cancelled', 'Cancel for Inactivity'))),
s3 AS (SELECT * FROM s2 WHERE EXISTS (
  SELECT 1 FROM set_lines l JOIN set_headers h ON h.set_id = l.set_id
  WHERE l.account_id = s2.account_id AND h.tenant = s2.tenant AND l.line_type = 'LIFELINE'
    AND h.set_type = 'SUBMISSION' AND h.set_status = 'COMPLETED')),
s4 AS (SELECT * FROM s3 WHERE EXISTS (
  SELECT 1 FROM response_lines r
  WHERE r.account_id = s3.account_id AND r.tenant = s3.tenant AND r.passed_edits = 'Y' AND r.file_type = 'UsacWireless2')),
s5 AS (SELECT * FROM s4 WHERE EXISTS (
  SELECT 1 FROM set_lines l JOIN latest h ON h.set_id = l.set_id
  WHERE l.account_id = s4.account_id AND h.tenant = s4.tenant AND l.line_type = 'LIFELINE' AND l.customer_status = 'ACTIVE'))
SELECT tenant, created_month, master_id, count(*) AS accounts,
       count(*) FILTER (account_id IN (SELECT account_id FROM s1)) AS ordered,
       count(*) FILTER (account_id IN (SELECT account_id FROM s2)) AS kept,
       count(*) FILTER (account_id IN (SELECT account_id FROM s3)) AS submitted,
       count(*) FILTER (account_id IN (SELECT account_id FROM s4)) AS passed,
       count(*) FILTER (account_id IN (SELECT account_id FROM s5)) AS active
FROM a LEFT JOIN masters USING (agent_id)
GROUP BY tenant, created_month, master_id
