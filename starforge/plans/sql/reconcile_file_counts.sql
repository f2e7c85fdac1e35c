-- Every workbook seen anywhere: state, registration, rows found against rows declared.
WITH ids AS (
  SELECT file_id FROM landed_files UNION SELECT file_id FROM landed_lines UNION SELECT file_id FROM sheet_cells
), l AS (
  SELECT file_id, count(DISTINCT row_id) AS found, count(DISTINCT load_id) AS loads FROM landed_lines GROUP BY file_id
), c AS (
  SELECT file_id, count(DISTINCT row_num) FILTER (WHERE sheet_index = 1 AND row_num >= 2) AS found
  FROM sheet_cells GROUP BY file_id
), s AS (
  SELECT ids.file_id, CASE WHEN l.file_id IS NOT NULL THEN 'landed' WHEN c.file_id IS NOT NULL THEN 'pending' ELSE 'missing' END AS state,
         f.file_id IS NOT NULL AS registered,
         CAST(CASE WHEN l.file_id IS NOT NULL THEN l.found WHEN c.file_id IS NOT NULL THEN c.found ELSE 0 END AS BIGINT) AS found_rows,
         f.declared_rows, coalesce(l.loads, 0) AS loads
  FROM ids LEFT JOIN landed_files f USING (file_id) LEFT JOIN l USING (file_id) LEFT JOIN c USING (file_id)
  WHERE ids.file_id IS NOT NULL
)
SELECT file_id, state, registered, found_rows, declared_rows,
       CASE WHEN declared_rows IS NULL THEN NULL ELSE found_rows = declared_rows END AS matches, loads
FROM s
