-- Monthly net sales, profit, units and lines per category.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
)
SELECT CAST(date_trunc('month', timezone('UTC', order_date)) AS DATE) AS month, category,
       coalesce(sum(sales), 0.0) AS net_sales, coalesce(sum(profit), 0.0) AS profit,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(*) AS lines
FROM counted WHERE order_date IS NOT NULL GROUP BY ALL
