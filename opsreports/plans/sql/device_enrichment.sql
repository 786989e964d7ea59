-- Every set line with its phone lines on the same account and plan, and the handset behind each.
SELECT l.set_line_id, l.account_id, p.phone_line_id, p.imei, u.device_type, u.device_maker, u.device_model
FROM (SELECT DISTINCT set_line_id, account_id, plan_id FROM set_lines) l
LEFT JOIN phone_lines p ON p.account_id = l.account_id AND p.plan_id = l.plan_id
LEFT JOIN device_units u ON u.imei = p.imei
