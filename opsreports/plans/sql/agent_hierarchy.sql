-- Each agent with manager and master two levels up, falling back to self.
WITH h AS (
  SELECT r.agent_id, r.first_name || ' ' || r.last_name AS agent_name, r.status AS rep_status,
         coalesce(m.agent_id, r.agent_id) AS manager_id,
         coalesce(m.first_name || ' ' || m.last_name, r.first_name || ' ' || r.last_name) AS manager_name,
         coalesce(m.status, r.status) AS manager_status,
         coalesce(g.agent_id, m.agent_id, r.agent_id) AS master_id,
         coalesce(g.first_name || ' ' || g.last_name, m.first_name || ' ' || m.last_name, r.first_name || ' ' || r.last_name) AS master_name,
         coalesce(g.status, m.status, r.status) AS master_status,
         r.representative_id, r.created_ts AS rep_created_ts
  FROM agents r LEFT JOIN agents m ON m.agent_id = r.parent_id LEFT JOIN agents g ON g.agent_id = m.parent_id)
SELECT agent_id, agent_name, rep_status, manager_id, manager_name, manager_status, master_id, master_name, master_status FROM h
