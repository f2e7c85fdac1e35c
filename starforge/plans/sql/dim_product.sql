-- Type 1 upsert of the newest product attributes into the catalog, stamped with the newest load time;
-- new products numbered above the largest key.
WITH src AS (
  SELECT product_id, product_name, category, sub_category FROM landed_lines WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_id DESC, file_id DESC, row_id DESC,
          product_name ASC NULLS FIRST, category ASC NULLS FIRST, sub_category ASC NULLS FIRST) = 1
), stamp AS (SELECT max(loaded_at) AS u FROM landed_lines),
dimp AS (
  SELECT c.product_key, c.product_id,
         CASE WHEN s.product_id IS NOT NULL THEN s.product_name ELSE c.product_name END AS product_name,
         CASE WHEN s.product_id IS NOT NULL THEN s.category ELSE c.category END AS category,
         CASE WHEN s.product_id IS NOT NULL THEN s.sub_category ELSE c.sub_category END AS sub_category,
         CASE WHEN s.product_id IS NOT NULL THEN (SELECT u FROM stamp) ELSE c.updated_at END AS updated_at
  FROM product_catalog c LEFT JOIN src s ON c.product_id = s.product_id
  UNION ALL
  SELECT CAST((SELECT coalesce(max(product_key), 0) FROM product_catalog) + row_number() OVER (ORDER BY s.product_id) AS BIGINT),
         s.product_id, s.product_name, s.category, s.sub_category, (SELECT u FROM stamp)
  FROM src s WHERE s.product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
)
SELECT * FROM dimp
