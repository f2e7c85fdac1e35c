-- Lines and units on weekends versus weekdays per UTC order year.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
), d AS (SELECT *, CAST(timezone('UTC', order_date) AS DATE) AS day FROM counted)
SELECT CAST(year(day) AS INT) AS year,
       CAST(CASE WHEN day IS NULL THEN NULL WHEN dayofweek(day) IN (0, 6) THEN 1 ELSE 0 END AS INT) AS is_weekend,
       count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM d GROUP BY ALL
