-- Dates and lines counted per eligible bin in the autumn 2023 campaign.
SELECT bin_code, COUNT(DISTINCT CAST(counted_ts AS DATE)) AS count_days, COUNT(*) AS count_lines,
       MIN(CAST(counted_ts AS DATE)) AS first_count_date, MAX(CAST(counted_ts AS DATE)) AS last_count_date
FROM (SELECT DISTINCT ch.* FROM count_history ch JOIN (SELECT bin_code, zone FROM bins WHERE warehouse = '01' AND bin_level = 'Remove from Grid') e ON e.bin_code = ch.bin_code WHERE year(ch.counted_ts) = 2023 AND month(ch.counted_ts) IN (10, 11, 12)) x GROUP BY bin_code
