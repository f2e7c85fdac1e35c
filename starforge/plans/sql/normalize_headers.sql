-- Header cells of each workbook's first sheet with their normalized names and collisions.
WITH h AS (
  SELECT DISTINCT file_id, col_num, value AS raw_header,
         lower(replace(replace(regexp_replace(value, '[ /-]', '_', 'g'), '(', ''), ')', '')) AS column_name
  FROM sheet_cells WHERE sheet_index = 1 AND row_num = 1
)
SELECT file_id, col_num, raw_header, column_name,
       count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides
FROM h
