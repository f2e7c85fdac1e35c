-- Sales people ranked by units within each UTC order year; ties share a rank.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
), p AS (
  SELECT CAST(year(timezone('UTC', order_date)) AS INT) AS year, retail_sales_people AS sales_person,
         CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS orders
  FROM counted
  WHERE retail_sales_people IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL
  GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY units DESC) AS INT) AS rank FROM p
