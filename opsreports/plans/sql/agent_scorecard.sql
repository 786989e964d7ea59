-- Scorecard of run date 2024-01-31 stamped 2024-01-31 00:00:00: the roster with one subquery per metric.
WITH h AS (
  SELECT r.agent_id, r.first_name || ' ' || r.last_name AS agent_name, r.status AS rep_status,
         coalesce(m.agent_id, r.agent_id) AS manager_id,
         coalesce(m.first_name || ' ' || m.last_name, r.first_name || ' ' || r.last_name) AS manager_name,
         coalesce(m.status, r.status) AS manager_status,
         coalesce(g.agent_id, m.agent_id, r.agent_id) AS master_id,
         coalesce(g.first_name || ' ' || g.last_name, m.first_name || ' ' || m.last_name, r.first_name || ' ' || r.last_name) AS master_name,
         coalesce(g.status, m.status, r.status) AS master_status,
         r.representative_id, r.created_ts AS rep_created_ts
  FROM agents r LEFT JOIN agents m ON m.agent_id = r.parent_id LEFT JOIN agents g ON g.agent_id = m.parent_id), latest AS (SELECT tenant, MAX(set_id) AS set_id FROM set_headers WHERE set_type = 'REPORTING' AND set_status = 'COMPLETED' GROUP BY tenant),
lines AS (SELECT DISTINCT l.* FROM set_lines l JOIN latest s ON s.tenant = l.tenant AND s.set_id = l.set_id),
acc AS (SELECT * FROM subscriber_accounts WHERE created_ts BETWEEN TIMESTAMP '2023-10-25 00:00:00' AND TIMESTAMP '2024-01-30 00:00:00'
        AND agent_id IS NOT NULL AND agent_id NOT IN (2446, 3181)),
roster AS (
  SELECT DISTINCT DATE '2024-01-23' AS period_start, DATE '2024-01-30' AS period_end,
         CASE a.company_id WHEN 1 THEN 'ASSIST' WHEN 6 THEN 'ENTOUCH' END AS tenant, o.agent_login,
         h.rep_created_ts, h.representative_id, h.agent_id, h.rep_status, h.agent_name AS rep_name, h.manager_id, h.manager_name,
         h.master_id, h.master_name
  FROM acc a JOIN order_states o ON o.account_id = a.account_id AND o.agent_login IS NOT NULL
  LEFT JOIN h ON h.agent_id = a.agent_id),
ll AS (SELECT * FROM lines WHERE line_type = 'LIFELINE' AND agent_id IS NOT NULL),
m1 AS (SELECT tenant, agent_id, COUNT(*) AS v FROM ll WHERE activated_ts BETWEEN TIMESTAMP '2024-01-23 00:00:00' AND TIMESTAMP '2024-01-30 00:00:00' GROUP BY 1, 2),
m2 AS (SELECT tenant, agent_id, CAST(CASE WHEN (COUNT(DISTINCT address1)) IS NULL OR (COUNT(DISTINCT address1)) = 0 THEN NULL ELSE sign(COUNT(*)) * sign(COUNT(DISTINCT address1)) * ((20000 * CAST(abs((COUNT(*)) * 100) AS HUGEINT) + CAST(abs((COUNT(DISTINCT address1)) * 100) AS HUGEINT)) // (2 * CAST(abs((COUNT(DISTINCT address1)) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS v FROM ll WHERE activated_ts BETWEEN TIMESTAMP '2024-01-23 00:00:00' AND TIMESTAMP '2024-01-30 00:00:00' GROUP BY 1, 2),
m3 AS (SELECT CASE company_code WHEN 'AST' THEN 'ASSIST' WHEN 'HHV' THEN 'ENTOUCH' END AS tenant, agent_login,
              CAST(CASE WHEN (COUNT(*)) IS NULL OR (COUNT(*)) = 0 THEN NULL ELSE sign(COUNT(*) FILTER (WHERE last_status IN ('Auditor Cancelled', 'Cancel for Inactivity'))) * sign(COUNT(*)) * ((20000 * CAST(abs((COUNT(*) FILTER (WHERE last_status IN ('Auditor Cancelled', 'Cancel for Inactivity'))) * 100) AS HUGEINT) + CAST(abs((COUNT(*)) * 100) AS HUGEINT)) // (2 * CAST(abs((COUNT(*)) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS v
       FROM (SELECT DISTINCT * FROM order_states WHERE order_date BETWEEN DATE '2024-01-23' AND DATE '2024-01-30' AND agent_login IS NOT NULL) o
       WHERE company_code IN ('AST', 'HHV') GROUP BY 1, 2),
m4 AS (SELECT tenant, agent_id, CAST(CASE WHEN (COUNT(DISTINCT CAST(activated_ts AS DATE))) IS NULL OR (COUNT(DISTINCT CAST(activated_ts AS DATE))) = 0 THEN NULL ELSE sign(COUNT(*)) * sign(COUNT(DISTINCT CAST(activated_ts AS DATE))) * ((20000 * CAST(abs((COUNT(*)) * 100) AS HUGEINT) + CAST(abs((COUNT(DISTINCT CAST(activated_ts AS DATE))) * 100) AS HUGEINT)) // (2 * CAST(abs((COUNT(DISTINCT CAST(activated_ts AS DATE))) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS v FROM ll WHERE activated_ts BETWEEN TIMESTAMP '2024-01-23 00:00:00' AND TIMESTAMP '2024-01-30 00:00:00' GROUP BY 1, 2),
m5 AS (SELECT tenant, agent_id, CAST(CASE WHEN (COUNT(*)) IS NULL OR (COUNT(*)) = 0 THEN NULL ELSE sign(COUNT(*) FILTER (WHERE customer_status = 'ACTIVE')) * sign(COUNT(*)) * ((20000 * CAST(abs((COUNT(*) FILTER (WHERE customer_status = 'ACTIVE')) * 100) AS HUGEINT) + CAST(abs((COUNT(*)) * 100) AS HUGEINT)) // (2 * CAST(abs((COUNT(*)) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS v FROM ll WHERE activated_ts BETWEEN TIMESTAMP '2023-11-01 00:00:00' AND TIMESTAMP '2024-01-30 00:00:00' GROUP BY 1, 2),
u AS (SELECT l.tenant, l.agent_id, l.activated_ts,
             CASE WHEN a.last_call_ts IS NULL OR a.last_data_ts IS NULL OR a.last_text_ts IS NULL THEN NULL
                  ELSE greatest(a.last_call_ts, a.last_data_ts, a.last_text_ts) END AS last_use
      FROM ll l LEFT JOIN subscriber_accounts a ON a.account_id = l.account_id WHERE l.activated_ts BETWEEN TIMESTAMP '2023-10-25 00:00:00' AND TIMESTAMP '2024-01-23 00:00:00'),
m6 AS (SELECT tenant, agent_id, COUNT(*) FILTER (WHERE CAST(last_use AS DATE) - CAST(activated_ts AS DATE) >= 2) AS v FROM u GROUP BY 1, 2),
m7 AS (SELECT tenant, agent_id, COUNT(*) FILTER (WHERE CAST(last_use AS DATE) - CAST(activated_ts AS DATE) >= 8) AS v FROM u GROUP BY 1, 2),
m8 AS (SELECT tenant, agent_id, COUNT(*) AS v FROM ll WHERE activated_ts BETWEEN TIMESTAMP '2023-10-25 00:00:00' AND TIMESTAMP '2024-01-23 00:00:00' GROUP BY 1, 2),
m9 AS (SELECT agent_login, COUNT(*) FILTER (WHERE status = 'DMD Failure') AS v, COUNT(*) AS n FROM (SELECT DISTINCT * FROM order_attempts WHERE order_date BETWEEN DATE '2024-01-23' AND DATE '2024-01-30') a WHERE agent_login IS NOT NULL GROUP BY 1),
m11 AS (SELECT a.agent_login, COUNT(*) FILTER (WHERE coalesce(CASE WHEN a.state = 'CA' AND dayofweek(l.t) = 0 THEN hour(l.t) >= 21 OR hour(l.t) < 10
           WHEN a.state = 'CA' THEN hour(l.t) >= 23 OR hour(l.t) < 8
           WHEN a.state IS NOT NULL THEN hour(l.t) >= 20 OR hour(l.t) < 8 ELSE false END, false)) AS v
        FROM (SELECT DISTINCT * FROM order_attempts WHERE order_date BETWEEN DATE '2024-01-23' AND DATE '2024-01-30') a, LATERAL (SELECT timezone('America/Chicago', a.order_ts AT TIME ZONE 'UTC') AS t) l
        WHERE a.agent_login IS NOT NULL AND a.agent_login NOT IN ('astselfenroll', 'hhvEcommBQ') GROUP BY 1),
tr AS (SELECT * FROM lines WHERE agent_id IS NOT NULL),
m12 AS (SELECT tenant, agent_id, CAST(CASE WHEN (COUNT(*)) IS NULL OR (COUNT(*)) = 0 THEN NULL ELSE sign(COUNT(*) FILTER (WHERE program_status IN ('SETGEN_BROADBAND_TRANSFER', 'SETGEN_NLAD_TRANSFER', 'SETGEN_XEROX_TRANSFER'))) * sign(COUNT(*)) * ((20000 * CAST(abs((COUNT(*) FILTER (WHERE program_status IN ('SETGEN_BROADBAND_TRANSFER', 'SETGEN_NLAD_TRANSFER', 'SETGEN_XEROX_TRANSFER'))) * 100) AS HUGEINT) + CAST(abs((COUNT(*)) * 100) AS HUGEINT)) // (2 * CAST(abs((COUNT(*)) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS v
        FROM tr WHERE activated_ts BETWEEN TIMESTAMP '2023-12-24 00:00:00' AND TIMESTAMP '2024-01-23 00:00:00' GROUP BY 1, 2),
m13 AS (SELECT tenant, agent_id, CAST(CASE WHEN (COUNT(*)) IS NULL OR (COUNT(*)) = 0 THEN NULL ELSE sign(COUNT(*) FILTER (WHERE program_status IN ('SETGEN_BROADBAND_TRANSFER', 'SETGEN_NLAD_TRANSFER', 'SETGEN_XEROX_TRANSFER'))) * sign(COUNT(*)) * ((20000 * CAST(abs((COUNT(*) FILTER (WHERE program_status IN ('SETGEN_BROADBAND_TRANSFER', 'SETGEN_NLAD_TRANSFER', 'SETGEN_XEROX_TRANSFER'))) * 100) AS HUGEINT) + CAST(abs((COUNT(*)) * 100) AS HUGEINT)) // (2 * CAST(abs((COUNT(*)) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS v
        FROM tr WHERE activated_ts BETWEEN TIMESTAMP '2023-11-24 00:00:00' AND TIMESTAMP '2024-01-23 00:00:00' GROUP BY 1, 2),
b AS (SELECT time_bucket(INTERVAL 10 MINUTE, order_ts) AS bucket, agent, COUNT(*) AS n, MIN(agent_login) AS agent_login FROM (SELECT DISTINCT * FROM order_attempts WHERE order_date BETWEEN DATE '2024-01-23' AND DATE '2024-01-30') a GROUP BY 1, 2),
m16 AS (SELECT agent_login, COUNT(*) FILTER (WHERE n > 5) AS v FROM b WHERE agent_login IS NOT NULL GROUP BY 1),
card AS (
  SELECT r.*, coalesce(m1.v, 0) AS total_enrollments, coalesce(m2.v, 0) AS address_to_sub_ratio, coalesce(m3.v, 0) AS cancelled_order_pct,
         coalesce(m4.v, 0) AS enrollments_per_day_avg, coalesce(m5.v, 0) AS active_past_90day_pct,
         coalesce(m6.v, 0) AS usage_past_day2_total, coalesce(m7.v, 0) AS usage_past_day8_total, coalesce(m8.v, 0) AS enroll_past_90day_total,
         m9.v AS total_dmd_failures, CAST(CASE WHEN (m9.n) IS NULL OR (m9.n) = 0 THEN NULL ELSE sign(m9.v) * sign(m9.n) * ((20000 * CAST(abs((m9.v) * 100) AS HUGEINT) + CAST(abs((m9.n) * 100) AS HUGEINT)) // (2 * CAST(abs((m9.n) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS dmd_failure_order_pct, coalesce(m11.v, 0) AS after_hours_orders,
         coalesce(m12.v, 0) AS transfer_out_30d_pct, coalesce(m13.v, 0) AS transfer_out_60d_pct, m16.v AS attempts_above_velocity
  FROM roster r
  LEFT JOIN m1 ON m1.tenant = r.tenant AND m1.agent_id = r.agent_id LEFT JOIN m2 ON m2.tenant = r.tenant AND m2.agent_id = r.agent_id
  LEFT JOIN m3 ON m3.tenant = r.tenant AND m3.agent_login = r.agent_login
  LEFT JOIN m4 ON m4.tenant = r.tenant AND m4.agent_id = r.agent_id LEFT JOIN m5 ON m5.tenant = r.tenant AND m5.agent_id = r.agent_id
  LEFT JOIN m6 ON m6.tenant = r.tenant AND m6.agent_id = r.agent_id LEFT JOIN m7 ON m7.tenant = r.tenant AND m7.agent_id = r.agent_id
  LEFT JOIN m8 ON m8.tenant = r.tenant AND m8.agent_id = r.agent_id LEFT JOIN m9 ON m9.agent_login = r.agent_login
  LEFT JOIN m11 ON m11.agent_login = r.agent_login
  LEFT JOIN m12 ON m12.tenant = r.tenant AND m12.agent_id = r.agent_id LEFT JOIN m13 ON m13.tenant = r.tenant AND m13.agent_id = r.agent_id
  LEFT JOIN m16 ON m16.agent_login = r.agent_login)
SELECT period_start, period_end, tenant, agent_login, rep_created_ts, representative_id, agent_id, rep_status, rep_name, manager_id,
       manager_name, master_id, master_name, total_enrollments, address_to_sub_ratio, cancelled_order_pct, enrollments_per_day_avg,
       active_past_90day_pct, usage_past_day2_total, usage_past_day8_total, enroll_past_90day_total, total_dmd_failures,
       dmd_failure_order_pct, after_hours_orders, transfer_out_30d_pct, transfer_out_60d_pct,
       CAST(CASE WHEN (enroll_past_90day_total) IS NULL OR (enroll_past_90day_total) = 0 THEN NULL ELSE sign(usage_past_day2_total) * sign(enroll_past_90day_total) * ((20000 * CAST(abs((usage_past_day2_total) * 100) AS HUGEINT) + CAST(abs((enroll_past_90day_total) * 100) AS HUGEINT)) // (2 * CAST(abs((enroll_past_90day_total) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS usage_past_day2_past_90day_pct,
       CAST(CASE WHEN (enroll_past_90day_total) IS NULL OR (enroll_past_90day_total) = 0 THEN NULL ELSE sign(usage_past_day8_total) * sign(enroll_past_90day_total) * ((20000 * CAST(abs((usage_past_day8_total) * 100) AS HUGEINT) + CAST(abs((enroll_past_90day_total) * 100) AS HUGEINT)) // (2 * CAST(abs((enroll_past_90day_total) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS usage_past_day8_past_90day_pct,
       attempts_above_velocity, TIMESTAMP '2024-01-31 00:00:00' AS run_ts
FROM card
