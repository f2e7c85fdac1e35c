-- Units and lines per (region, category, UTC order year) over the latest copy of each workbook row.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
)
SELECT region, category, CAST(year(timezone('UTC', order_date)) AS INT) AS year,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(*) AS lines
FROM counted GROUP BY ALL
