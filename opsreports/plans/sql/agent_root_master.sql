-- True top of each agent's parent chain at any depth, with depth, dangling and loop flags.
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
roots AS (SELECT start, path, dangling, in_loop,
                 CASE WHEN in_loop THEN list_min(path[list_position(path, nxt):]) ELSE last END AS root_id FROM ends)
SELECT start AS agent_id, root_id, CAST(list_position(path, root_id) - 1 AS INTEGER) AS depth, dangling, in_loop FROM roots
