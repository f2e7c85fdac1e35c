-- Typed rows of every workbook's first sheet under normalized headers.
WITH first AS (
  SELECT DISTINCT ON (file_id, row_num, col_num) file_id, row_num, col_num, value
  FROM sheet_cells WHERE sheet_index = 1
), heads AS (
  SELECT file_id, col_num, lower(replace(replace(regexp_replace(value, '[ /-]', '_', 'g'), '(', ''), ')', '')) AS name
  FROM first WHERE row_num = 1
), cells AS (
  SELECT f.file_id, f.row_num, h.name, f.value FROM first f LEFT JOIN heads h USING (file_id, col_num) WHERE f.row_num >= 2
), wide AS (
  SELECT file_id, row_num,
    max(value) FILTER (WHERE name = 'row_id') AS row_id, max(value) FILTER (WHERE name = 'order_id') AS order_id,
    max(value) FILTER (WHERE name = 'order_date') AS order_date, max(value) FILTER (WHERE name = 'ship_date') AS ship_date,
    max(value) FILTER (WHERE name = 'ship_mode') AS ship_mode, max(value) FILTER (WHERE name = 'customer_id') AS customer_id,
    max(value) FILTER (WHERE name = 'customer_name') AS customer_name, max(value) FILTER (WHERE name = 'segment') AS segment,
    max(value) FILTER (WHERE name = 'country') AS country, max(value) FILTER (WHERE name = 'city') AS city,
    max(value) FILTER (WHERE name = 'state') AS state, max(value) FILTER (WHERE name = 'postal_code') AS postal_code,
    max(value) FILTER (WHERE name = 'region') AS region, max(value) FILTER (WHERE name = 'retail_sales_people') AS retail_sales_people,
    max(value) FILTER (WHERE name = 'product_id') AS product_id, max(value) FILTER (WHERE name = 'category') AS category,
    max(value) FILTER (WHERE name = 'sub_category') AS sub_category, max(value) FILTER (WHERE name = 'product_name') AS product_name,
    max(value) FILTER (WHERE name = 'sales') AS sales, max(value) FILTER (WHERE name = 'quantity') AS quantity,
    max(value) FILTER (WHERE name = 'discount') AS discount, max(value) FILTER (WHERE name = 'profit') AS profit,
    max(value) FILTER (WHERE name = 'returned') AS returned, max(value) FILTER (WHERE name = 'price_usd_unit') AS price_usd_unit
  FROM cells GROUP BY file_id, row_num
)
SELECT file_id, row_num, CAST(TRY_CAST(row_id AS DOUBLE) AS BIGINT) AS row_id, order_id,
       epoch_ms(CAST(round((TRY_CAST(order_date AS DECIMAL(24,12)) - 25569) * 86400000) AS BIGINT)) AS order_date,
       epoch_ms(CAST(round((TRY_CAST(ship_date AS DECIMAL(24,12)) - 25569) * 86400000) AS BIGINT)) AS ship_date,
       ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region, retail_sales_people,
       product_id, category, sub_category, product_name, TRY_CAST(sales AS DOUBLE) AS sales,
       CAST(TRY_CAST(quantity AS DOUBLE) AS BIGINT) AS quantity, TRY_CAST(discount AS DOUBLE) AS discount,
       TRY_CAST(profit AS DOUBLE) AS profit, returned, TRY_CAST(price_usd_unit AS DOUBLE) AS price_usd_unit
FROM wide
