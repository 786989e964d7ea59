-- Tenure of ASSIST lifeline lines activated from 2023-07-01, run date 2024-01-31, agent 2446 left out.
WITH latest AS (SELECT tenant, MAX(set_id) AS set_id FROM set_headers WHERE set_type = 'REPORTING' AND set_status = 'COMPLETED' GROUP BY tenant),
lines AS (SELECT DISTINCT l.* FROM set_lines l JOIN latest s ON s.tenant = l.tenant AND s.set_id = l.set_id), t AS (
  SELECT l.*, CAST((coalesce(CASE WHEN l.cancel_date = DATE '1969-12-31' THEN CAST(l.denied_ts AS DATE) ELSE l.cancel_date END, DATE '2024-01-31')
                   - CAST(l.activated_ts AS DATE)) AS INTEGER) AS loa,
         DATE '2024-01-31' - CAST(l.activated_ts AS DATE) AS since_activation,
         CAST(date_trunc('month', l.activated_ts) AS DATE) AS activation_month
  FROM lines l WHERE l.line_type = 'LIFELINE' AND l.activated_ts >= TIMESTAMP '2023-07-01 00:00:00' AND l.agent_id IS NOT NULL AND l.agent_id <> 2446),
tk AS (SELECT *, CAST(CASE WHEN (since_activation) IS NULL OR (since_activation) = 0 THEN NULL ELSE sign(loa) * sign(since_activation) * ((20000 * CAST(abs((loa) * 100) AS HUGEINT) + CAST(abs((since_activation) * 100) AS HUGEINT)) // (2 * CAST(abs((since_activation) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS normalized_loa FROM t WHERE loa > 0)
SELECT set_line_id, account_id, agent_id, activation_month, loa, normalized_loa FROM tk WHERE tenant = 'ASSIST'
