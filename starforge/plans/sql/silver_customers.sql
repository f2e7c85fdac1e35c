-- Each customer's attributes from a row dated on their latest UTC order day.
SELECT customer_id, customer_name, segment, country, city, state, postal_code, region,
       CAST(timezone('UTC', order_date) AS DATE) AS order_date
FROM landed_lines WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY CAST(timezone('UTC', order_date) AS DATE) DESC NULLS LAST,
        load_id DESC, file_id DESC, row_id DESC, customer_name ASC NULLS FIRST, segment ASC NULLS FIRST,
        country ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, postal_code ASC NULLS FIRST,
        region ASC NULLS FIRST) = 1
