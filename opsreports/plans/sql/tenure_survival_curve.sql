WITH latest AS (SELECT tenant, max(set_id) AS set_id FROM set_headers
                WHERE set_type = 'REPORTING' AND set_status = 'COMPLETED' GROUP BY tenant),
l AS (SELECT DISTINCT l.*, CASE WHEN cancel_date = '1969-12-31' THEN denied_ts::DATE ELSE cancel_date END AS end_date
      FROM set_lines l JOIN latest USING (tenant, set_id)
      WHERE line_type = 'LIFELINE' AND agent_id IS NOT NULL AND agent_id <> 2446),
d AS (SELECT tenant, agent_class, coalesce(end_date <= '2024-01-31', false) AS has_ended,
             datediff('day', activated_ts::DATE, CASE WHEN end_date <= '2024-01-31' THEN end_date ELSE '2024-01-31'::DATE END)::INT AS day
      FROM l),
c AS (SELECT tenant, agent_class, day, count(*) AS n, count(*) FILTER (has_ended) AS ended FROM d WHERE day >= 0 GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY tenant, agent_class ORDER BY day DESC)::BIGINT AS at_risk FROM c)
SELECT tenant, agent_class, day, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY tenant, agent_class ORDER BY day) AS survival
FROM r WHERE ended > 0
