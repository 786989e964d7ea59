-- ASSIST lifeline lines activated from 2023-07-01 (run date 2024-01-31, agent 2446 left out, loa > 0) with hierarchy,
-- tenure, location, error code, handset details and the DMD override flag of each order attempt.
WITH h AS (
  SELECT r.agent_id, r.agent_class, r.first_name || ' ' || r.last_name AS agent_name, r.status AS rep_status,
         coalesce(m.agent_id, r.agent_id) AS manager_id,
         coalesce(m.first_name || ' ' || m.last_name, r.first_name || ' ' || r.last_name) AS manager_name,
         coalesce(m.status, r.status) AS manager_status,
         coalesce(g.agent_id, m.agent_id, r.agent_id) AS master_id,
         coalesce(g.first_name || ' ' || g.last_name, m.first_name || ' ' || m.last_name, r.first_name || ' ' || r.last_name) AS master_name,
         coalesce(g.status, m.status, r.status) AS master_status
  FROM agents r LEFT JOIN agents m ON m.agent_id = r.parent_id LEFT JOIN agents g ON g.agent_id = m.parent_id),
latest AS (SELECT tenant, MAX(set_id) AS set_id FROM set_headers WHERE set_type = 'REPORTING' AND set_status = 'COMPLETED' GROUP BY tenant),
lines AS (SELECT DISTINCT l.* FROM set_lines l JOIN latest s ON s.tenant = l.tenant AND s.set_id = l.set_id),
t AS (
  SELECT l.*, CAST((coalesce(CASE WHEN l.cancel_date = DATE '1969-12-31' THEN CAST(l.denied_ts AS DATE) ELSE l.cancel_date END, DATE '2024-01-31')
                   - CAST(l.activated_ts AS DATE)) AS INTEGER) AS loa,
         DATE '2024-01-31' - CAST(l.activated_ts AS DATE) AS since_activation,
         CAST(date_trunc('month', l.activated_ts) AS DATE) AS activation_month
  FROM lines l WHERE l.tenant = 'ASSIST' AND l.line_type = 'LIFELINE' AND l.activated_ts >= TIMESTAMP '2023-07-01 00:00:00'
    AND l.agent_id IS NOT NULL AND l.agent_id <> 2446),
attempts AS (SELECT DISTINCT attempt_id, account_id, dmd_override FROM order_attempts WHERE account_id IS NOT NULL)
SELECT h.master_id, h.master_name, h.manager_id, h.manager_name, t.agent_id, h.agent_name AS rep_name, t.agent_class,
       h.rep_status, h.manager_status, h.master_status, t.activation_month, t.loa, CAST(CASE WHEN (t.since_activation) IS NULL OR (t.since_activation) = 0 THEN NULL ELSE sign(t.loa) * sign(t.since_activation) * ((20000 * CAST(abs((t.loa) * 100) AS HUGEINT) + CAST(abs((t.since_activation) * 100) AS HUGEINT)) // (2 * CAST(abs((t.since_activation) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS normalized_loa,
       t.tribal_flag, t.city, t.state, t.zip, t.account_id, t.error_code,
       u.device_type, u.device_maker, u.device_model, coalesce(a.dmd_override, 'N') AS dmd_override_flag
FROM t LEFT JOIN h ON h.agent_id = t.agent_id
LEFT JOIN phone_lines p ON p.account_id = t.account_id AND p.plan_id = t.plan_id
LEFT JOIN device_units u ON u.imei = p.imei
LEFT JOIN attempts a ON a.account_id = t.account_id
WHERE t.loa > 0
