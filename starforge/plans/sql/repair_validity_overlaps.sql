-- Versions made to abut: valid_to = next valid_from, the last one open; NULL ids or starts unchanged.
WITH o AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from, customer_key) AS nxt
  FROM customer_history WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
)
SELECT customer_key, customer_id, customer_name, segment, country, city, state, postal_code, region, order_date,
       valid_from, coalesce(nxt, DATE '9999-12-31') AS valid_to, nxt IS NULL AS is_current
FROM o
UNION ALL
SELECT * FROM customer_history WHERE customer_id IS NULL OR valid_from IS NULL
