WITH h AS (
  SELECT r.agent_id, r.agent_class, coalesce(g.agent_id, m.agent_id, r.agent_id) AS master_id,
         coalesce(g.first_name || ' ' || g.last_name, m.first_name || ' ' || m.last_name, r.first_name || ' ' || r.last_name) AS master_name
  FROM agents r LEFT JOIN agents m ON m.agent_id = r.parent_id LEFT JOIN agents g ON g.agent_id = m.parent_id),
passed AS (
  SELECT r.activity_month AS response_month, CAST(date_trunc('month', r.activation_date) AS DATE) AS activation_month,
         r.tribal_flag, r.state, h.master_id, count(DISTINCT r.response_line_id) AS total_passed
  FROM response_lines r LEFT JOIN subscriber_accounts o ON o.account_id = r.account_id AND o.company_id = 6
  LEFT JOIN h ON h.agent_id = o.agent_id
  WHERE r.tenant = 'ENTOUCH' AND r.revision = '0' AND r.passed_edits = 'Y' AND r.file_type = 'UsacWireless2'
  GROUP BY ALL),
l AS (
  SELECT DISTINCT x.* FROM set_lines x JOIN set_headers s ON s.set_id = x.set_id
  WHERE s.tenant = 'ENTOUCH' AND s.set_type = 'SUBMISSION' AND s.set_status = 'COMPLETED' AND s.activity_month >= DATE '2022-07-31'
    AND x.line_type = 'LIFELINE' AND x.error_code IS NOT NULL AND x.error_code <> 'X002'
    AND CAST(date_trunc('month', x.activated_ts) AS DATE) = x.activity_month),
cohorts AS (
  SELECT l.set_id, l.activity_month AS cohort_month, l.tribal_flag, l.state, min(l.agent_class) AS agent_class, h.master_id,
         min(h.master_name) AS master_name, count(*) AS total_submissions
  FROM l LEFT JOIN h ON h.agent_id = l.agent_id GROUP BY ALL),
counts AS (
  SELECT r.response_id, r.activity_month AS response_month, c.*, p.total_passed
  FROM cohorts c JOIN responses r ON r.tenant = 'ENTOUCH' AND r.revision = '0' AND r.activity_month >= DATE '2022-07-31'
  LEFT JOIN passed p ON p.response_month = r.activity_month AND p.activation_month = c.cohort_month
       AND p.tribal_flag = c.tribal_flag AND p.state = c.state AND p.master_id = c.master_id)
SELECT * FROM counts
