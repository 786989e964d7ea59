WITH s AS (
  SELECT h.tenant, h.activity_month, l.account_id, max((l.set_line_id, l.set_id, l.error_code)) AS line
  FROM set_lines l JOIN set_headers h ON h.set_id = l.set_id
  WHERE l.line_type = 'LIFELINE' AND h.set_type = 'SUBMISSION' AND h.set_status = 'COMPLETED'
    AND EXISTS (SELECT 1 FROM responses r
                WHERE r.tenant = h.tenant AND r.activity_month = h.activity_month AND r.revision = '0')
  GROUP BY ALL),
a AS (SELECT tenant, activity_month, account_id, count(*) FILTER (passed_edits = 'Y') AS passed
      FROM response_lines WHERE file_type = 'UsacWireless2' GROUP BY ALL)
SELECT s.tenant, s.activity_month, s.account_id, if(a.passed IS NULL, 'NOT_ANSWERED', 'FAILED') AS outcome,
       s.line[2] AS set_id, s.line[3] AS error_code
FROM s LEFT JOIN a USING (tenant, activity_month, account_id)
WHERE coalesce(a.passed, 0) = 0
