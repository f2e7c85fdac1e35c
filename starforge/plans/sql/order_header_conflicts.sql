-- Orders whose lines disagree on a header field.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
), p AS (
  SELECT order_id, count(DISTINCT CAST(timezone('UTC', order_date) AS DATE)) AS order_dates,
         count(DISTINCT CAST(timezone('UTC', ship_date) AS DATE)) AS ship_dates,
         count(DISTINCT ship_mode) AS ship_modes, count(DISTINCT customer_id) AS customer_ids,
         count(DISTINCT returned) AS returned_values, count(*) AS lines
  FROM counted WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT * FROM p WHERE greatest(order_dates, ship_dates, ship_modes, customer_ids, returned_values) > 1
