-- Calendar days after 2026-12-31 up to the latest order day of the raw lines and the workbooks.
WITH heads AS (
  SELECT DISTINCT file_id, col_num FROM sheet_cells
  WHERE sheet_index = 1 AND row_num = 1
    AND lower(replace(replace(regexp_replace(value, '[ /-]', '_', 'g'), '(', ''), ')', '')) = 'order_date'
), days AS (
  SELECT CAST(timezone('UTC', order_date) AS DATE) AS d FROM landed_lines
  UNION ALL
  SELECT CAST(epoch_ms(CAST(round((TRY_CAST(c.value AS DECIMAL(24,12)) - 25569) * 86400000) AS BIGINT)) AS DATE)
  FROM sheet_cells c JOIN heads h USING (file_id, col_num) WHERE c.sheet_index = 1 AND c.row_num >= 2
), span AS (SELECT max(d) AS m FROM days),
cal AS (
  SELECT CAST(unnest(generate_series(DATE '2027-01-01', (SELECT m FROM span), INTERVAL 1 DAY)) AS DATE) AS date
  WHERE (SELECT m FROM span) > DATE '2026-12-31'
)
SELECT date, CAST(strftime(date, '%Y%m%d') AS INT) AS date_key, CAST(year(date) AS INT) AS year,
       CAST(month(date) AS INT) AS month, CAST(day(date) AS INT) AS day, CAST(weekofyear(date) AS INT) AS week,
       CAST(quarter(date) AS INT) AS quarter, CAST(dayofweek(date) + 1 AS INT) AS day_of_week,
       CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM cal
