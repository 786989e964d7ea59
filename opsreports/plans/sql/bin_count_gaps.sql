-- Per eligible bin counted in October-December 2023: count dates, first and last, longest gap between
-- consecutive count dates, and days from the last count to 2023-12-15.
WITH d AS (
  SELECT DISTINCT c.bin_code, CAST(c.counted_ts AS DATE) AS d
  FROM count_history c JOIN bins b ON b.bin_code = c.bin_code AND b.warehouse = '01' AND b.bin_level = 'Remove from Grid'
  WHERE year(c.counted_ts) = 2023 AND month(c.counted_ts) IN (10, 11, 12)),
g AS (SELECT bin_code, d, d - lag(d) OVER (PARTITION BY bin_code ORDER BY d) AS gap FROM d)
SELECT bin_code, COUNT(*) AS count_days, MIN(d) AS first_count_date, MAX(d) AS last_count_date,
       CAST(coalesce(MAX(gap), 0) AS INTEGER) AS longest_gap_days, CAST(DATE '2023-12-15' - MAX(d) AS INTEGER) AS days_since_last
FROM g GROUP BY bin_code
