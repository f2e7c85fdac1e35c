-- Months from the order month to the month of first arrival, over first copies.
WITH firsts AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id ASC) = 1
)
SELECT CAST((year(timezone('UTC', loaded_at)) * 12 + month(timezone('UTC', loaded_at)))
          - (year(timezone('UTC', order_date)) * 12 + month(timezone('UTC', order_date))) AS INT) AS lag_months,
       count(*) AS lines
FROM firsts GROUP BY ALL
