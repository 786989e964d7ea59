-- Lifeline enrollments per tenant, master, manager and activation month in the latest completed reporting sets.
WITH h AS (
  SELECT r.agent_id, r.first_name || ' ' || r.last_name AS agent_name, r.status AS rep_status,
         coalesce(m.agent_id, r.agent_id) AS manager_id,
         coalesce(m.first_name || ' ' || m.last_name, r.first_name || ' ' || r.last_name) AS manager_name,
         coalesce(m.status, r.status) AS manager_status,
         coalesce(g.agent_id, m.agent_id, r.agent_id) AS master_id,
         coalesce(g.first_name || ' ' || g.last_name, m.first_name || ' ' || m.last_name, r.first_name || ' ' || r.last_name) AS master_name,
         coalesce(g.status, m.status, r.status) AS master_status,
         r.representative_id, r.created_ts AS rep_created_ts
  FROM agents r LEFT JOIN agents m ON m.agent_id = r.parent_id LEFT JOIN agents g ON g.agent_id = m.parent_id), latest AS (SELECT tenant, MAX(set_id) AS set_id FROM set_headers WHERE set_type = 'REPORTING' AND set_status = 'COMPLETED' GROUP BY tenant),
lines AS (SELECT DISTINCT l.* FROM set_lines l JOIN latest s ON s.tenant = l.tenant AND s.set_id = l.set_id)
SELECT l.tenant, h.master_id, h.manager_id, CAST(date_trunc('month', l.activated_ts) AS DATE) AS activation_month, COUNT(*) AS enrollments,
       COUNT(DISTINCT l.agent_id) AS reps, COUNT(*) FILTER (WHERE l.customer_status = 'ACTIVE') AS active
FROM lines l LEFT JOIN h ON h.agent_id = l.agent_id WHERE l.line_type = 'LIFELINE' GROUP BY 1, 2, 3, 4
