-- Relocations (city or state changed) between consecutive customer versions.
WITH obs AS (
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
), t AS (
  SELECT lag(region) OVER w AS from_region, region AS to_region, CAST(year(valid_from) AS INT) AS year,
         lag(valid_from) OVER w IS NOT NULL AS has_prev,
         (lag(city) OVER w IS DISTINCT FROM city) OR (lag(state) OVER w IS DISTINCT FROM state) AS moved
  FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT from_region, to_region, year, count(*) AS moves FROM t WHERE has_prev AND moved GROUP BY ALL
