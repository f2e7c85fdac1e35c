-- Latest copies failing a load check, with the failed checks in rule order.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
), r AS (
  SELECT file_id, row_id, load_id, list_filter([
    CASE WHEN order_id IS NULL THEN 'order_id_null' END,
    CASE WHEN product_id IS NULL THEN 'product_id_null' END,
    CASE WHEN customer_id IS NULL THEN 'customer_id_null' END,
    CASE WHEN order_date IS NULL THEN 'order_date_null' END,
    CASE WHEN quantity IS NULL OR quantity < 1 THEN 'quantity_invalid' END,
    CASE WHEN discount IS NULL OR discount < 0 OR discount > 1 THEN 'discount_invalid' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM counted
)
SELECT * FROM r WHERE len(reasons) > 0
