-- Normalized addresses shared by at least 5 accounts in a tenant's latest completed reporting set.
WITH latest AS (SELECT tenant, MAX(set_id) AS set_id FROM set_headers WHERE set_type = 'REPORTING' AND set_status = 'COMPLETED' GROUP BY tenant),
lines AS (SELECT DISTINCT l.* FROM set_lines l JOIN latest s ON s.tenant = l.tenant AND s.set_id = l.set_id),
n AS (SELECT tenant, upper(regexp_replace(regexp_replace(address1, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS address,
             account_id, agent_id, state FROM lines WHERE address1 IS NOT NULL)
SELECT tenant, address, COUNT(DISTINCT account_id) AS accounts, COUNT(*) AS lines, COUNT(DISTINCT agent_id) AS agents,
       COUNT(DISTINCT state) AS states
FROM n GROUP BY 1, 2 HAVING COUNT(DISTINCT account_id) >= 5
