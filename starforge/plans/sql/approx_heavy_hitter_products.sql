-- Products with at least one percent of their UTC year's units (exact units).
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
), u AS (
  SELECT CAST(year(timezone('UTC', order_date)) AS INT) AS year, product_id, sum(quantity) AS units
  FROM counted WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
)
SELECT year, product_id, CAST(units AS DOUBLE) AS est_units FROM u
WHERE units >= 0.01 * (SELECT sum(units) FROM u t WHERE t.year = u.year)
