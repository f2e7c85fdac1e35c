-- Attribute combinations loaded since 2026-02-01 that differ from the product catalog.
SELECT c.product_key, c.product_id, c.product_name AS catalog_name, l.product_name, l.category, l.sub_category, count(*) AS lines
FROM landed_lines l JOIN product_catalog c ON l.product_id = c.product_id
WHERE l.loaded_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00'
  AND (l.product_name IS DISTINCT FROM c.product_name OR l.category IS DISTINCT FROM c.category
       OR l.sub_category IS DISTINCT FROM c.sub_category)
GROUP BY ALL
