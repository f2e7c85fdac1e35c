-- One header per order id from its newest row (then latest workbook and row, then smallest values).
WITH hdr AS (
  SELECT order_id, CAST(timezone('UTC', order_date) AS DATE) AS order_date, CAST(timezone('UTC', ship_date) AS DATE) AS ship_date,
         ship_mode, returned, customer_id, retail_sales_people AS sales_person_name
  FROM landed_lines WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_id DESC, file_id DESC, row_id DESC,
          order_date ASC NULLS FIRST, ship_date ASC NULLS FIRST, ship_mode ASC NULLS FIRST, returned ASC NULLS FIRST,
          customer_id ASC NULLS FIRST, retail_sales_people ASC NULLS FIRST) = 1
)
SELECT * FROM hdr
