-- Per customer over the latest copies: first and last order day, orders, lines, units, net sales.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
)
SELECT customer_id, min(CAST(timezone('UTC', order_date) AS DATE)) AS first_order_date,
       max(CAST(timezone('UTC', order_date) AS DATE)) AS last_order_date,
       count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(sales), 0.0) AS net_sales
FROM counted WHERE customer_id IS NOT NULL GROUP BY customer_id
