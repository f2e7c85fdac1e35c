-- Number of orders by number of lines.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
)
SELECT lines, count(*) AS orders FROM (
  SELECT order_id, count(*) AS lines FROM counted WHERE order_id IS NOT NULL GROUP BY order_id
) GROUP BY lines
