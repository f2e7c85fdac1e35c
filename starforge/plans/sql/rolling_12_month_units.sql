-- Monthly units per category, gaps filled, with a trailing twelve-month total.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
), m AS (
  SELECT category, CAST(date_trunc('month', timezone('UTC', order_date)) AS DATE) AS month, sum(quantity) AS units
  FROM counted WHERE category IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
), span AS (SELECT category, min(month) AS lo, max(month) AS hi FROM m GROUP BY category),
grid AS (
  SELECT category, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
), f AS (
  SELECT g.category, g.month, CAST(coalesce(m.units, 0) AS BIGINT) AS units
  FROM grid g LEFT JOIN m USING (category, month)
)
SELECT category, month, units,
       CAST(sum(units) OVER (PARTITION BY category ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS units_12m
FROM f
