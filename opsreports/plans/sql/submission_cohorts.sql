-- ENTOUCH submission cohorts of completed sets from 2022-07-31 on: lifeline lines activated in their set's month.
WITH h AS (
  SELECT r.agent_id, coalesce(g.agent_id, m.agent_id, r.agent_id) AS master_id,
         coalesce(g.first_name || ' ' || g.last_name, m.first_name || ' ' || m.last_name, r.first_name || ' ' || r.last_name) AS master_name
  FROM agents r LEFT JOIN agents m ON m.agent_id = r.parent_id LEFT JOIN agents g ON g.agent_id = m.parent_id),
s AS (SELECT set_id FROM set_headers WHERE tenant = 'ENTOUCH' AND set_type = 'SUBMISSION' AND set_status = 'COMPLETED'
      AND activity_month >= DATE '2022-07-31'),
l AS (SELECT DISTINCT x.* FROM set_lines x JOIN s ON s.set_id = x.set_id
      WHERE x.line_type = 'LIFELINE' AND x.error_code IS NOT NULL AND x.error_code <> 'X002'
        AND CAST(date_trunc('month', x.activated_ts) AS DATE) = x.activity_month)
SELECT l.set_id, l.activity_month, l.tribal_flag, l.state, h.master_id, MIN(h.master_name) AS master_name,
       MIN(l.agent_class) AS agent_class, COUNT(*) AS total_submissions
FROM l LEFT JOIN h ON h.agent_id = l.agent_id GROUP BY 1, 2, 3, 4, 5
