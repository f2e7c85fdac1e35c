-- Customers by quarter of their first order day, and those ordering again within 365 days.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
), d AS (
  SELECT DISTINCT customer_id, CAST(timezone('UTC', order_date) AS DATE) AS day
  FROM counted WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), f AS (SELECT customer_id, min(day) AS first_day FROM d GROUP BY customer_id),
r AS (
  SELECT f.customer_id, CAST(date_trunc('quarter', f.first_day) AS DATE) AS cohort,
         bool_or(d.day > f.first_day AND d.day <= f.first_day + INTERVAL 365 DAY) AS again
  FROM f JOIN d USING (customer_id) GROUP BY ALL
)
SELECT cohort, count(*) AS customers, count(*) FILTER (WHERE again) AS repeat_customers,
       count(*) FILTER (WHERE again) / count(*) AS repeat_rate
FROM r GROUP BY cohort
