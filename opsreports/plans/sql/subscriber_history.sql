WITH s AS (
  SELECT h.tenant, l.account_id, h.created_ts, h.set_id,
         max((l.set_line_id, l.agent_id, l.customer_status, l.program_status)) AS line
  FROM set_lines l JOIN set_headers h ON h.set_id = l.set_id
  WHERE h.set_status = 'COMPLETED' GROUP BY ALL),
c AS (
  SELECT *, line[2] AS agent_id, line[3] AS customer_status, line[4] AS program_status,
         row_number() OVER w = 1 OR lag(line[2]) OVER w IS DISTINCT FROM line[2]
         OR lag(line[3]) OVER w IS DISTINCT FROM line[3] OR lag(line[4]) OVER w IS DISTINCT FROM line[4] AS changed
  FROM s WINDOW w AS (PARTITION BY tenant, account_id ORDER BY created_ts, set_id)),
v AS (
  SELECT *, count(*) FILTER (changed) OVER (PARTITION BY tenant, account_id ORDER BY created_ts, set_id) AS version FROM c),
r AS (
  SELECT tenant, account_id, version, agent_id, customer_status, program_status, min(created_ts) AS valid_from, count(*) AS sets
  FROM v GROUP BY ALL)
SELECT tenant, account_id, version, agent_id, customer_status, program_status, valid_from,
       lead(valid_from) OVER (PARTITION BY tenant, account_id ORDER BY version) AS valid_to, sets
FROM r
