-- Order-to-ship days per ship mode: count, mean, extremes, early shipments, lower median.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
), d AS (
  SELECT ship_mode, CAST(timezone('UTC', ship_date) AS DATE) - CAST(timezone('UTC', order_date) AS DATE) AS delay
  FROM counted WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ship_mode ORDER BY delay) AS rn, count(*) OVER (PARTITION BY ship_mode) AS n FROM d
)
SELECT ship_mode, count(*) AS lines, avg(delay)::DOUBLE AS avg_days, CAST(min(delay) AS INT) AS min_days,
       CAST(max(delay) AS INT) AS max_days, count(*) FILTER (WHERE delay < 0) AS early_lines,
       CAST(min(delay) FILTER (WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)) AS INT) AS median_days
FROM r GROUP BY ship_mode
