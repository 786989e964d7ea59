-- Share of lifeline lines activated 2023-10-25 to 2024-01-23 used 2 or more days after activation.
WITH latest AS (SELECT tenant, MAX(set_id) AS set_id FROM set_headers WHERE set_type = 'REPORTING' AND set_status = 'COMPLETED' GROUP BY tenant),
lines AS (SELECT DISTINCT l.* FROM set_lines l JOIN latest s ON s.tenant = l.tenant AND s.set_id = l.set_id),
u AS (SELECT l.tenant, l.agent_id,
             CASE WHEN a.last_call_ts IS NULL OR a.last_data_ts IS NULL OR a.last_text_ts IS NULL THEN NULL
                  ELSE greatest(a.last_call_ts, a.last_data_ts, a.last_text_ts) END AS last_use, l.activated_ts
      FROM lines l LEFT JOIN subscriber_accounts a ON a.account_id = l.account_id
      WHERE l.line_type = 'LIFELINE' AND l.agent_id IS NOT NULL AND l.activated_ts BETWEEN TIMESTAMP '2023-10-25 00:00:00' AND TIMESTAMP '2024-01-23 00:00:00'),
g AS (SELECT tenant, agent_id, COUNT(*) FILTER (WHERE last_use IS NOT NULL AND CAST(last_use AS DATE) - CAST(activated_ts AS DATE) >= 2) AS used,
             COUNT(*) AS lines FROM u GROUP BY tenant, agent_id)
SELECT tenant, agent_id, used AS usage_past_day2_total, lines AS enroll_past_90day_total,
       CAST(CASE WHEN (lines) IS NULL OR (lines) = 0 THEN NULL ELSE sign(used) * sign(lines) * ((20000 * CAST(abs((used) * 100) AS HUGEINT) + CAST(abs((lines) * 100) AS HUGEINT)) // (2 * CAST(abs((lines) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS usage_past_day2_past_90day_pct FROM g
