-- Eligible bins with no count in October-December 2023, with their latest count before October.
SELECT e.bin_code, e.zone,
       (SELECT MAX(c.counted_ts) FROM count_history c WHERE c.bin_code = e.bin_code AND c.counted_ts < TIMESTAMP '2023-10-01 00:00:00') AS last_counted
FROM (SELECT bin_code, zone FROM bins WHERE warehouse = '01' AND bin_level = 'Remove from Grid') e
WHERE NOT EXISTS (SELECT 1 FROM count_history c WHERE c.bin_code = e.bin_code
                  AND year(c.counted_ts) = 2023 AND month(c.counted_ts) IN (10, 11, 12))
