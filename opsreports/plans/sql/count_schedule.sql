WITH days AS (
  SELECT day, row_number() OVER (ORDER BY day) AS nr
  FROM (SELECT day::DATE AS day, row_number() OVER (ORDER BY day DESC) AS from_end
        FROM range(DATE '2023-10-16', DATE '2023-12-16', INTERVAL 1 DAY) t(day) WHERE isodow(day) <= 5)
  WHERE from_end > 3),
open_bins AS (
  SELECT bin_code, zone, ntile(42) OVER (ORDER BY encode(bin_code)) AS nr FROM bins b
  WHERE warehouse = '01' AND bin_level = 'Remove from Grid' AND NOT EXISTS (
    SELECT 1 FROM count_history c
    WHERE c.bin_code = b.bin_code AND c.counted_ts >= '2023-10-01' AND c.counted_ts < '2023-10-16'))
SELECT bin_code, zone, day AS count_date FROM open_bins JOIN days USING (nr)
