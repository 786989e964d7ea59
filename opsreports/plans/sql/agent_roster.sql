-- Scorecard roster for run date 2024-01-31 (period 2024-01-23 to 2024-01-30).
WITH h AS (
  SELECT r.agent_id, r.first_name || ' ' || r.last_name AS agent_name, r.status AS rep_status,
         coalesce(m.agent_id, r.agent_id) AS manager_id,
         coalesce(m.first_name || ' ' || m.last_name, r.first_name || ' ' || r.last_name) AS manager_name,
         coalesce(m.status, r.status) AS manager_status,
         coalesce(g.agent_id, m.agent_id, r.agent_id) AS master_id,
         coalesce(g.first_name || ' ' || g.last_name, m.first_name || ' ' || m.last_name, r.first_name || ' ' || r.last_name) AS master_name,
         coalesce(g.status, m.status, r.status) AS master_status,
         r.representative_id, r.created_ts AS rep_created_ts
  FROM agents r LEFT JOIN agents m ON m.agent_id = r.parent_id LEFT JOIN agents g ON g.agent_id = m.parent_id),
acc AS (SELECT * FROM subscriber_accounts WHERE created_ts BETWEEN TIMESTAMP '2023-10-25 00:00:00' AND TIMESTAMP '2024-01-30 00:00:00'
        AND agent_id IS NOT NULL AND agent_id NOT IN (2446, 3181))
SELECT DISTINCT DATE '2024-01-23' AS period_start, DATE '2024-01-30' AS period_end,
       CASE a.company_id WHEN 1 THEN 'ASSIST' WHEN 6 THEN 'ENTOUCH' END AS tenant, o.agent_login,
       h.rep_created_ts, h.representative_id, h.agent_id, h.rep_status, h.agent_name AS rep_name, h.manager_id, h.manager_name,
       h.master_id, h.master_name
FROM acc a JOIN order_states o ON o.account_id = a.account_id AND o.agent_login IS NOT NULL
LEFT JOIN h ON h.agent_id = a.agent_id
