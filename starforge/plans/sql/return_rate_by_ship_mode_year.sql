-- Share of returned lines per ship mode and UTC order year.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
)
SELECT ship_mode, CAST(year(timezone('UTC', order_date)) AS INT) AS year, count(*) AS lines,
       CAST(count(*) FILTER (WHERE returned = 'Yes') AS BIGINT) AS returned_lines,
       count(*) FILTER (WHERE returned = 'Yes') / count(*) AS return_rate
FROM counted WHERE returned IS NOT NULL GROUP BY ALL
