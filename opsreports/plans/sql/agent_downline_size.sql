-- Direct reports and distinct agents below each agent at any depth.
WITH RECURSIVE walk(start, node, path) AS (
  SELECT agent_id, agent_id, [agent_id] FROM agents
  UNION ALL
  SELECT w.start, a.parent_id, list_append(w.path, a.parent_id)
  FROM walk w JOIN agents a ON a.agent_id = w.node
  WHERE a.parent_id IS NOT NULL AND a.parent_id <> a.agent_id AND a.parent_id IN (SELECT agent_id FROM agents)
    AND NOT list_contains(w.path, a.parent_id)),
full_path AS (SELECT start, arg_max(path, len(path)) AS path FROM walk GROUP BY start),
ends AS (SELECT f.start, f.path, a.parent_id AS nxt, a.agent_id AS last,
                a.parent_id IS NOT NULL AND a.parent_id <> a.agent_id AND a.parent_id NOT IN (SELECT agent_id FROM agents) AS dangling,
                a.parent_id IS NOT NULL AND list_contains(f.path, a.parent_id) AND a.parent_id <> a.agent_id AS in_loop
         FROM full_path f JOIN agents a ON a.agent_id = f.path[len(f.path)]),
above AS (SELECT DISTINCT f.start, u.node FROM full_path f, UNNEST(f.path) AS u(node) WHERE u.node <> f.start),
dl AS (SELECT node, COUNT(DISTINCT start) AS downline FROM above GROUP BY node),
dr AS (SELECT parent_id AS node, COUNT(*) AS direct_reports FROM agents WHERE parent_id IS NOT NULL AND parent_id <> agent_id GROUP BY 1)
SELECT a.agent_id, coalesce(dr.direct_reports, 0) AS direct_reports, coalesce(dl.downline, 0) AS downline
FROM agents a LEFT JOIN dr ON dr.node = a.agent_id LEFT JOIN dl ON dl.node = a.agent_id
