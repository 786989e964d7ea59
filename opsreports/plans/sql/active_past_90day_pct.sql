-- Active share of lifeline lines activated 2023-11-01 to 2024-01-30 per tenant and agent.
WITH latest AS (SELECT tenant, MAX(set_id) AS set_id FROM set_headers WHERE set_type = 'REPORTING' AND set_status = 'COMPLETED' GROUP BY tenant),
lines AS (SELECT DISTINCT l.* FROM set_lines l JOIN latest s ON s.tenant = l.tenant AND s.set_id = l.set_id),
g AS (SELECT tenant, agent_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE customer_status = 'ACTIVE') AS active FROM lines
      WHERE line_type = 'LIFELINE' AND agent_id IS NOT NULL AND activated_ts BETWEEN TIMESTAMP '2023-11-01 00:00:00' AND TIMESTAMP '2024-01-30 00:00:00' GROUP BY tenant, agent_id)
SELECT tenant, agent_id, lines, active, CAST(CASE WHEN (lines) IS NULL OR (lines) = 0 THEN NULL ELSE sign(active) * sign(lines) * ((20000 * CAST(abs((active) * 100) AS HUGEINT) + CAST(abs((lines) * 100) AS HUGEINT)) // (2 * CAST(abs((lines) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS active_past_90day_pct FROM g
