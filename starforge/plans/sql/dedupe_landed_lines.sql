-- Each workbook row once: its copy from the greatest load.
SELECT * FROM landed_lines
QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
