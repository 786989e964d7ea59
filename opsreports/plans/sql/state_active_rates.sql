-- Active and tribal share of lifeline lines per tenant and state in the latest completed reporting sets.
WITH latest AS (SELECT tenant, MAX(set_id) AS set_id FROM set_headers WHERE set_type = 'REPORTING' AND set_status = 'COMPLETED' GROUP BY tenant),
lines AS (SELECT DISTINCT l.* FROM set_lines l JOIN latest s ON s.tenant = l.tenant AND s.set_id = l.set_id),
g AS (SELECT tenant, state, COUNT(*) AS lines, COUNT(*) FILTER (WHERE customer_status = 'ACTIVE') AS active,
             COUNT(*) FILTER (WHERE tribal_flag = 'Y') AS tribal FROM lines WHERE line_type = 'LIFELINE' GROUP BY 1, 2)
SELECT tenant, state, lines, active, tribal, CAST(CASE WHEN (lines) IS NULL OR (lines) = 0 THEN NULL ELSE sign(active) * sign(lines) * ((20000 * CAST(abs((active) * 100) AS HUGEINT) + CAST(abs((lines) * 100) AS HUGEINT)) // (2 * CAST(abs((lines) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS active_rate, CAST(CASE WHEN (lines) IS NULL OR (lines) = 0 THEN NULL ELSE sign(tribal) * sign(lines) * ((20000 * CAST(abs((tribal) * 100) AS HUGEINT) + CAST(abs((lines) * 100) AS HUGEINT)) // (2 * CAST(abs((lines) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS tribal_share FROM g
