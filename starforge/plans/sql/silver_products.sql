-- One row per product id from its newest row; no load timestamp given.
SELECT product_id, product_name, category, sub_category, CAST(NULL AS TIMESTAMP) AS updated_at
FROM landed_lines WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_id DESC, file_id DESC, row_id DESC,
        product_name ASC NULLS FIRST, category ASC NULLS FIRST, sub_category ASC NULLS FIRST) = 1
