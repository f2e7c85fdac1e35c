-- Sales fact: order lines with header, half-open customer version, product key and calendar key.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
), ol AS (
  SELECT order_id, product_id, CAST(sum(quantity) AS INT) AS quantity,
         -- exact half-up rounding in integer hundredths (DuckDB divides decimals as doubles)
         CAST(CAST((sum(CASE WHEN quantity IS NOT NULL AND discount IS NOT NULL THEN CAST(CAST(discount AS DECIMAL(18,10)) * 10000000000 AS HUGEINT) * quantity END) * 100
                    + sum(CASE WHEN quantity IS NOT NULL AND discount IS NOT NULL THEN CAST(quantity AS HUGEINT) END) * 5000000000)
                   // nullif(sum(CASE WHEN quantity IS NOT NULL AND discount IS NOT NULL THEN CAST(quantity AS HUGEINT) END) * 10000000000, 0)
              AS DECIMAL(5,0)) * 0.01 AS DECIMAL(5,2)) AS discount
  FROM (SELECT *, max(load_id) OVER (PARTITION BY order_id, product_id) AS newest
        FROM counted WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
  WHERE load_id = newest GROUP BY order_id, product_id
), hdr AS (
  SELECT order_id, CAST(timezone('UTC', order_date) AS DATE) AS order_date, CAST(timezone('UTC', ship_date) AS DATE) AS ship_date,
         ship_mode, returned, customer_id, retail_sales_people AS sales_person_name
  FROM landed_lines WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_id DESC, file_id DESC, row_id DESC,
          order_date ASC NULLS FIRST, ship_date ASC NULLS FIRST, ship_mode ASC NULLS FIRST, returned ASC NULLS FIRST,
          customer_id ASC NULLS FIRST, retail_sales_people ASC NULLS FIRST) = 1
), obs AS (
  SELECT customer_id, CAST(timezone('UTC', order_date) AS DATE) AS day, customer_name, segment, country, region, state, city, postal_code
  FROM landed_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, CAST(timezone('UTC', order_date) AS DATE)
          ORDER BY load_id DESC, file_id DESC, row_id DESC, customer_name ASC NULLS FIRST, segment ASC NULLS FIRST,
          country ASC NULLS FIRST, region ASC NULLS FIRST, state ASC NULLS FIRST, city ASC NULLS FIRST, postal_code ASC NULLS FIRST) = 1
), runs AS (
  SELECT *, (segment, country, region, state, city, postal_code) IS DISTINCT FROM
            lag((segment, country, region, state, city, postal_code)) OVER (PARTITION BY customer_id ORDER BY day)
            OR lag(day) OVER (PARTITION BY customer_id ORDER BY day) IS NULL AS opens
  FROM obs
), versions AS (
  SELECT customer_id, customer_name, segment, country, city, state, postal_code, region, day AS order_date, day AS valid_from,
         coalesce(lead(day) OVER (PARTITION BY customer_id ORDER BY day), DATE '9999-12-31') AS valid_to
  FROM runs WHERE opens
), src AS (
  SELECT product_id, product_name, category, sub_category FROM landed_lines WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_id DESC, file_id DESC, row_id DESC,
          product_name ASC NULLS FIRST, category ASC NULLS FIRST, sub_category ASC NULLS FIRST) = 1
), stamp AS (SELECT max(loaded_at) AS u FROM landed_lines),
dimp AS (
  SELECT c.product_key, c.product_id,
         CASE WHEN s.product_id IS NOT NULL THEN s.product_name ELSE c.product_name END AS product_name,
         CASE WHEN s.product_id IS NOT NULL THEN s.category ELSE c.category END AS category,
         CASE WHEN s.product_id IS NOT NULL THEN s.sub_category ELSE c.sub_category END AS sub_category,
         CASE WHEN s.product_id IS NOT NULL THEN (SELECT u FROM stamp) ELSE c.updated_at END AS updated_at
  FROM product_catalog c LEFT JOIN src s ON c.product_id = s.product_id
  UNION ALL
  SELECT CAST((SELECT coalesce(max(product_key), 0) FROM product_catalog) + row_number() OVER (ORDER BY s.product_id) AS BIGINT),
         s.product_id, s.product_name, s.category, s.sub_category, (SELECT u FROM stamp)
  FROM src s WHERE s.product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
),
cust AS (SELECT row_number() OVER (ORDER BY customer_id, valid_from) AS customer_key, * FROM versions)
SELECT ol.order_id, ol.product_id, CAST(c.customer_key AS BIGINT) AS customer_key, p.product_key,
       CAST(strftime(h.order_date, '%Y%m%d') AS INT) AS date_key, ol.quantity, ol.discount
FROM ol
JOIN hdr h ON h.order_id = ol.order_id AND h.order_date IS NOT NULL AND h.customer_id IS NOT NULL
JOIN cust c ON c.customer_id = h.customer_id AND c.valid_from <= h.order_date AND h.order_date < c.valid_to
JOIN dimp p ON p.product_id = ol.product_id
WHERE h.order_date BETWEEN DATE '1992-01-01' AND DATE '2026-12-31'
