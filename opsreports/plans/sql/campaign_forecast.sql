-- Per autumn 2023 campaign date: bins newly covered, covered so far, left, five-date pace and projected finish.
WITH eb AS (SELECT bin_code FROM bins WHERE warehouse = '01' AND bin_level = 'Remove from Grid'),
c AS (SELECT DISTINCT ch.bin_code, CAST(ch.counted_ts AS DATE) AS d FROM count_history ch JOIN eb ON eb.bin_code = ch.bin_code
      WHERE year(ch.counted_ts) = 2023 AND month(ch.counted_ts) IN (10, 11, 12)),
dates AS (SELECT DISTINCT d FROM c),
firsts AS (SELECT bin_code, MIN(d) AS d FROM c GROUP BY 1),
nb AS (SELECT dates.d, COUNT(firsts.bin_code) AS new_bins FROM dates LEFT JOIN firsts ON firsts.d = dates.d GROUP BY 1),
t AS (SELECT COUNT(*) AS total FROM eb),
w AS (SELECT d, new_bins, SUM(new_bins) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS covered,
             AVG(new_bins) OVER (ORDER BY d ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS pace FROM nb),
r AS (
  SELECT w.*, t.total - w.covered AS bins_left,
         CASE WHEN w.pace > 0 THEN CAST(ceil((t.total - w.covered) / w.pace) AS BIGINT) END AS days_to_finish,
         CAST((DATE '2023-12-15' - w.d) + 1
              - 2 * (CASE WHEN w.d <= DATE '2023-12-15'
                          THEN (SELECT COUNT(*) FROM range(w.d + INTERVAL 1 DAY, DATE '2023-12-15' + INTERVAL 1 DAY, INTERVAL 1 DAY) s(x) WHERE dayofweek(x) = 0)
                          ELSE -(SELECT COUNT(*) FROM range(DATE '2023-12-15' + INTERVAL 1 DAY, w.d + INTERVAL 1 DAY, INTERVAL 1 DAY) s(x) WHERE dayofweek(x) = 0) END)
              - CASE WHEN dayofweek(w.d) IN (0, 6) THEN 1 ELSE 0 END - 3 AS INTEGER) AS days_remaining
  FROM w, t)
SELECT d AS count_date, new_bins, CAST(covered AS BIGINT) AS bins_covered, CAST(bins_left AS BIGINT) AS bins_left,
       CAST(round(pace, 2) AS DECIMAL(12,2)) AS recent_pace, days_to_finish, days_remaining,
       coalesce(days_to_finish <= days_remaining, false) OR bins_left <= 0 AS on_track
FROM r
