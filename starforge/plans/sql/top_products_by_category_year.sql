-- Ten best-selling products by units per category and UTC order year.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
), u AS (
  SELECT category, CAST(year(timezone('UTC', order_date)) AS INT) AS year, product_id, CAST(sum(quantity) AS BIGINT) AS units
  FROM counted
  WHERE product_id IS NOT NULL AND category IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL
  GROUP BY ALL
)
SELECT category, year, CAST(rank AS INT) AS rank, product_id, units FROM (
  SELECT *, row_number() OVER (PARTITION BY category, year ORDER BY units DESC, product_id ASC) AS rank FROM u
) WHERE rank <= 10
