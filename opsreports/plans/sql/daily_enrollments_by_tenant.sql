-- Lifeline enrollments per tenant and activation day in the latest completed reporting sets.
WITH latest AS (SELECT tenant, MAX(set_id) AS set_id FROM set_headers WHERE set_type = 'REPORTING' AND set_status = 'COMPLETED' GROUP BY tenant),
lines AS (SELECT DISTINCT l.* FROM set_lines l JOIN latest s ON s.tenant = l.tenant AND s.set_id = l.set_id)
SELECT tenant, CAST(activated_ts AS DATE) AS activation_date, COUNT(*) AS enrollments, COUNT(DISTINCT agent_id) AS agents,
       COUNT(DISTINCT account_id) AS accounts
FROM lines WHERE line_type = 'LIFELINE' GROUP BY 1, 2
