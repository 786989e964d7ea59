-- Agents behind each order login through the accounts of its orders.
WITH o AS (SELECT DISTINCT * FROM order_states WHERE agent_login IS NOT NULL),
m AS (SELECT o.agent_login, o.account_id, a.agent_id, a.account_id IS NOT NULL AS matched FROM o LEFT JOIN subscriber_accounts a ON a.account_id = o.account_id),
pa AS (SELECT agent_login, agent_id, COUNT(DISTINCT account_id) AS n FROM m WHERE agent_id IS NOT NULL GROUP BY 1, 2),
best AS (SELECT agent_login, agent_id FROM pa QUALIFY row_number() OVER (PARTITION BY agent_login ORDER BY n DESC, agent_id ASC) = 1)
SELECT m.agent_login, COUNT(DISTINCT m.account_id) AS accounts, COUNT(DISTINCT m.agent_id) AS agents, b.agent_id AS main_agent_id,
       COUNT(*) FILTER (WHERE NOT m.matched) AS unmatched_orders
FROM m LEFT JOIN best b ON b.agent_login = m.agent_login GROUP BY m.agent_login, b.agent_id
