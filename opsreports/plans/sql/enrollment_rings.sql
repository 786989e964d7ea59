WITH RECURSIVE latest AS (
  SELECT tenant, max(set_id) AS set_id FROM set_headers
  WHERE set_type = 'REPORTING' AND set_status = 'COMPLETED' GROUP BY tenant),
lines AS (SELECT l.* FROM set_lines l JOIN latest USING (tenant, set_id)),
shares AS (
  SELECT DISTINCT account_id, 'home ' || zip || ' '
         || upper(regexp_replace(regexp_replace(address1, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS shared
  FROM lines WHERE address1 IS NOT NULL AND zip IS NOT NULL
  UNION SELECT account_id, 'handset ' || imei FROM phone_lines
  WHERE imei IS NOT NULL AND account_id IN (SELECT account_id FROM lines)),
stars AS (SELECT account_id AS a, min(account_id) OVER (PARTITION BY shared) AS b FROM shares),
links AS (SELECT a, b FROM stars WHERE a <> b UNION SELECT b, a FROM stars WHERE a <> b),
reach AS (SELECT a, a AS b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b),
rings AS (SELECT a AS account_id, min(b) AS ring_id FROM reach GROUP BY a)
SELECT r.account_id, r.ring_id, s.ring_accounts, s.ring_agents
FROM rings r JOIN (SELECT ring_id, count(DISTINCT account_id) AS ring_accounts, count(DISTINCT agent_id) AS ring_agents
                   FROM rings JOIN lines USING (account_id) GROUP BY ring_id) s USING (ring_id)
