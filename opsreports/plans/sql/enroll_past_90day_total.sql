-- Lifeline enrollments activated 2023-10-25 to 2024-01-23 per tenant and agent.
WITH latest AS (SELECT tenant, MAX(set_id) AS set_id FROM set_headers WHERE set_type = 'REPORTING' AND set_status = 'COMPLETED' GROUP BY tenant),
lines AS (SELECT DISTINCT l.* FROM set_lines l JOIN latest s ON s.tenant = l.tenant AND s.set_id = l.set_id)
SELECT tenant, agent_id, COUNT(*) AS enroll_past_90day_total FROM lines
WHERE line_type = 'LIFELINE' AND agent_id IS NOT NULL AND activated_ts BETWEEN TIMESTAMP '2023-10-25 00:00:00' AND TIMESTAMP '2024-01-23 00:00:00' GROUP BY tenant, agent_id
