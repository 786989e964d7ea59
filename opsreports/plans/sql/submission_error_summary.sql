-- Lines per submission set and error code, with lifeline and in-month counts.
SELECT l.set_id, l.error_code, h.tenant, h.activity_month, h.set_status, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE l.line_type = 'LIFELINE') AS lifeline_lines,
       COUNT(*) FILTER (WHERE CAST(date_trunc('month', l.activated_ts) AS DATE) = h.activity_month) AS in_month_lines
FROM (SELECT DISTINCT * FROM set_lines) l JOIN set_headers h ON h.set_id = l.set_id AND h.set_type = 'SUBMISSION'
GROUP BY l.set_id, l.error_code, h.tenant, h.activity_month, h.set_status
