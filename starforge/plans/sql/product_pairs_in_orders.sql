-- Product pairs bought together in at least five orders.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
), op AS (SELECT DISTINCT order_id, product_id FROM counted WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL HAVING count(*) >= 5
