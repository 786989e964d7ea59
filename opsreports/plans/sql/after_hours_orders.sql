-- Attempts outside allowed Central-time hours per login over 2024-01-23 to 2024-01-30, self-service logins left out.
SELECT a.agent_login, COUNT(*) FILTER (WHERE coalesce((CASE WHEN a.state = 'CA' AND dayofweek(l.t) = 0 THEN hour(l.t) >= 21 OR hour(l.t) < 10
           WHEN a.state = 'CA' THEN hour(l.t) >= 23 OR hour(l.t) < 8
           WHEN a.state IS NOT NULL THEN hour(l.t) >= 20 OR hour(l.t) < 8 ELSE false END), false)) AS after_hours_orders
FROM (SELECT DISTINCT * FROM order_attempts WHERE order_date BETWEEN DATE '2024-01-23' AND DATE '2024-01-30') a, LATERAL (SELECT timezone('America/Chicago', a.order_ts AT TIME ZONE 'UTC') AS t) l
WHERE a.agent_login IS NOT NULL AND a.agent_login NOT IN ('astselfenroll', 'hhvEcommBQ')
GROUP BY a.agent_login
