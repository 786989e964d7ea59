-- Days from activation to latest use of lifeline lines per tenant, in fixed bands.
WITH latest AS (SELECT tenant, MAX(set_id) AS set_id FROM set_headers WHERE set_type = 'REPORTING' AND set_status = 'COMPLETED' GROUP BY tenant),
lines AS (SELECT DISTINCT l.* FROM set_lines l JOIN latest s ON s.tenant = l.tenant AND s.set_id = l.set_id),
u AS (SELECT l.tenant, CAST(CASE WHEN a.last_call_ts IS NULL OR a.last_data_ts IS NULL OR a.last_text_ts IS NULL THEN NULL
                        ELSE greatest(a.last_call_ts, a.last_data_ts, a.last_text_ts) END AS DATE) - CAST(l.activated_ts AS DATE) AS lag
      FROM lines l LEFT JOIN subscriber_accounts a ON a.account_id = l.account_id WHERE l.line_type = 'LIFELINE'),
g AS (SELECT tenant, CASE WHEN lag IS NULL THEN 'none' WHEN lag < 0 THEN 'negative' WHEN lag <= 1 THEN '0-1' WHEN lag <= 7 THEN '2-7'
                          WHEN lag <= 30 THEN '8-30' ELSE '31+' END AS band, COUNT(*) AS lines FROM u GROUP BY 1, 2)
SELECT tenant, band, lines, CAST(CASE WHEN (SUM(lines) OVER (PARTITION BY tenant)) IS NULL OR (SUM(lines) OVER (PARTITION BY tenant)) = 0 THEN NULL ELSE sign(lines) * sign(SUM(lines) OVER (PARTITION BY tenant)) * ((20000 * CAST(abs((lines) * 100) AS HUGEINT) + CAST(abs((SUM(lines) OVER (PARTITION BY tenant)) * 100) AS HUGEINT)) // (2 * CAST(abs((SUM(lines) OVER (PARTITION BY tenant)) * 100) AS HUGEINT))) * 0.0001 END AS DECIMAL(18,4)) AS share FROM g
