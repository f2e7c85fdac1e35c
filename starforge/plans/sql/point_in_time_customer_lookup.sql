-- Each counted line with the customer version(s) in force on its UTC order day (half-open).
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
)
SELECT c.file_id, c.row_id, c.order_id, c.customer_id, CAST(timezone('UTC', c.order_date) AS DATE) AS order_date, h.customer_key
FROM counted c JOIN customer_history h
  ON c.customer_id = h.customer_id
 AND h.valid_from <= CAST(timezone('UTC', c.order_date) AS DATE)
 AND CAST(timezone('UTC', c.order_date) AS DATE) < h.valid_to
