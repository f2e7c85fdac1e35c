-- Units per region and UTC year with the previous year's units and growth.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
), u AS (
  SELECT region, CAST(year(timezone('UTC', order_date)) AS INT) AS year, CAST(sum(quantity) AS BIGINT) AS units
  FROM counted WHERE order_date IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
)
SELECT a.region, a.year, a.units, b.units AS prev_units,
       CASE WHEN b.units IS NULL OR b.units = 0 THEN NULL ELSE a.units / b.units - 1 END AS growth
FROM u a LEFT JOIN u b ON a.region IS NOT DISTINCT FROM b.region AND b.year = a.year - 1
