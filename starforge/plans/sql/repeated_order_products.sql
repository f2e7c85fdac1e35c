-- (order, product) pairs carried by more than one workbook row.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
)
SELECT order_id, product_id, count(*) AS rows, count(DISTINCT load_id) AS loads,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM counted WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
