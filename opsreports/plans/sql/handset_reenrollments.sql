WITH latest AS (
  SELECT tenant, max(set_id) AS set_id FROM set_headers
  WHERE set_type = 'REPORTING' AND set_status = 'COMPLETED' GROUP BY tenant),
l AS (
  SELECT DISTINCT account_id, agent_id, activated_ts,
         if(cancel_date = DATE '1969-12-31', CAST(denied_ts AS DATE), cancel_date) AS ended
  FROM set_lines JOIN latest USING (tenant, set_id) WHERE line_type = 'LIFELINE'
  QUALIFY rank() OVER (PARTITION BY account_id ORDER BY set_line_id DESC) = 1),
p AS (SELECT DISTINCT account_id, imei FROM phone_lines WHERE imei IS NOT NULL)
SELECT a.account_id, a.agent_id, b.account_id AS earlier_account_id, b.agent_id AS earlier_agent_id,
       CAST(a.activated_ts AS DATE) - b.ended AS days_between
FROM l a JOIN p pa ON pa.account_id = a.account_id JOIN p pb ON pb.imei = pa.imei JOIN l b ON b.account_id = pb.account_id
WHERE b.account_id <> a.account_id AND b.activated_ts < a.activated_ts AND b.ended <= CAST(a.activated_ts AS DATE)
QUALIFY row_number() OVER (PARTITION BY a.account_id ORDER BY b.ended DESC, b.account_id DESC) = 1
