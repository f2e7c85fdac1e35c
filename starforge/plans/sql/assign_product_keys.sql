-- New product ids numbered above the catalog's largest key in byte order.
WITH n AS (
  SELECT DISTINCT product_id FROM landed_lines
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
)
SELECT product_id, CAST((SELECT coalesce(max(product_key), 0) FROM product_catalog)
                        + row_number() OVER (ORDER BY CAST(product_id AS BLOB)) AS BIGINT) AS product_key
FROM n
