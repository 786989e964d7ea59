-- Set lines that pass every check against their header, the accounts and the zip format.
SELECT DISTINCT l.set_line_id, l.set_id, l.tenant, l.account_id, l.activated_ts, h.set_type
FROM set_lines l JOIN set_headers h ON h.set_id = l.set_id
WHERE l.tenant IS NOT DISTINCT FROM h.tenant AND l.activity_month IS NOT DISTINCT FROM h.activity_month
  AND l.account_id IN (SELECT account_id FROM subscriber_accounts)
  AND (l.zip IS NULL OR regexp_full_match(l.zip, '[0-9]{5}'))
