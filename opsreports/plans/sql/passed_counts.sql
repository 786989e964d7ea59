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
  GROUP BY ALL)
SELECT * FROM passed
