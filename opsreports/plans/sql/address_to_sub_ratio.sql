-- Lines per distinct address per tenant and agent in the week 2024-01-23 to 2024-01-30.
WITH latest AS (SELECT tenant, MAX(set_id) AS set_id FROM set_headers WHERE set_type = 'REPORTING' AND set_status = 'COMPLETED' GROUP BY tenant),
lines AS (SELECT DISTINCT l.* FROM set_lines l JOIN latest s ON s.tenant = l.tenant AND s.set_id = l.set_id),
g AS (SELECT tenant, agent_id, COUNT(*) AS lines, COUNT(DISTINCT address1) AS addresses FROM lines
      WHERE line_type = 'LIFELINE' AND agent_id IS NOT NULL AND activated_ts BETWEEN TIMESTAMP '2024-01-23 00:00:00' AND TIMESTAMP '2024-01-30 00:00:00' GROUP BY tenant, agent_id)
SELECT tenant, agent_id, lines, addresses, CAST(CASE WHEN (addresses) IS NULL OR (addresses) = 0 THEN NULL ELSE sign(lines) * sign(addresses) * ((20000 * CAST(abs((lines) * 100) AS HUGEINT) + CAST(abs((addresses) * 100) AS HUGEINT)) // (2 * CAST(abs((addresses) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS address_to_sub_ratio FROM g
